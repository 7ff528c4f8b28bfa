"""Token ids of whole texts, with words encoded once per worker."""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np

END_OF_TEXT = np.uint32(0).tobytes()

# A word, cut off where punctuation other than an apostrophe follows; else
# everything up to the next white space.  The first form keeps the space before.
_SPACED = re.compile(r"\s*[^\W_]+(?![\w'])|\s*\S+|\s+")
_BARE = re.compile(r"[^\W_]+(?![\w'])|\S+")
# White space to Python's ``re`` but not to the tokenizers library.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian uint32."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class TextEncoder:
    """Encode texts with a ``tokenizers`` vocabulary file as little-endian uint32 ids.

    The vocabularies meant here split a text into words before merging, and no
    token reaches over the place where white space begins or a word ends.  So a
    text is cut there, and the ids of every piece are kept in a dictionary: a
    frequent word goes through the library once per worker.  The ids equal
    those of encoding the text in one call; texts whose pieces could differ
    (separator control characters, characters not in composed form) take that
    one call.  Strings of special tokens inside a text are ordinary text.

    The dictionary starts anew when it holds ``max_words`` pieces, and pieces
    of more than 64 characters are not kept, which bounds a worker's memory.
    """

    def __init__(self, vocabulary: str, max_words: int = 900_000):
        # Spark's tasks already use all cores; threads of the library would only take time from them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._words: dict[str, bytes] = {}
        self._max_words = max_words
        # Some vocabularies ignore white space and case; then fewer pieces differ.
        same = lambda a, b: self.encode_whole(a) == self.encode_whole(b)
        self._chunk = _BARE if same("a b", " a\n b ") else _SPACED
        self._folds_case = same("AB \u00c9", "ab \u00e9")

    def _pieces(self, text: str | None) -> list[str]:
        """The text's pieces; none if it is empty or has to be encoded whole."""
        if not text or _SEPARATORS.search(text) or not (
                text.isascii() or unicodedata.is_normalized("NFC", text)):
            return []
        # Python lower-cases a capital sigma by its place in the word, the library doesn't.
        lower = self._folds_case and "\u03a3" not in text
        return self._chunk.findall(text.lower() if lower else text)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text from one call of the library."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return _packed(ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        words, long = self._words, {}
        chunks = [self._pieces(t) for t in texts]
        used = set(chain.from_iterable(chunks))
        new = [c for c in used if c not in words]
        if len(words) + len(new) > self._max_words:
            words.clear()
            new = list(used)
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            encoded = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for c, e in zip(part, encoded):
                (words if len(c) <= 64 else long)[c] = _packed(e.ids)
        get = {**words, **long}.__getitem__ if long else words.__getitem__
        return [b"".join(map(get, c)) if c else self.encode_whole(t) if t else b""
                for t, c in zip(texts, chunks)]


@lru_cache(maxsize=2)
def shared_encoder(vocabulary: str) -> TextEncoder:
    """This worker's encoder for a vocabulary file, kept from task to task."""
    return TextEncoder(vocabulary)
