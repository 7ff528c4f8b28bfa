import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.llm.packing import pack, plan_slots, token_pieces
from tripcast.llm.token_store import read_document, read_token_shards, write_token_shards
from tripcast.llm.tokens import TextEncoder

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = [None, "", " ", "\n\n x", "it's 'tis  !!'s", "a\x1cb", "e\u0301te\u0301", "\u03a3\u0391\u03a3 \u0130x",
       "<|endoftext|>", "w" * 500, "_a_b1.2,3", "A b. " * 4000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=VOCABULARIES)
def encoder(request):
    return TextEncoder(path(request.param), max_words=50)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40)
                      | st.text("aB's _.!\n\t1\u00e9\u03a3\u0307", max_size=40), max_size=4))
def test_pieces_give_the_ids_of_whole_texts(encoder, texts):
    assert encoder.encode(texts) == [encoder.encode_whole(t) if t else b"" for t in texts]


def test_odd_texts_encode_like_one_call(encoder):
    assert encoder.encode(ODD) == [encoder.encode_whole(t) if t else b"" for t in ODD]


def test_the_library_starts_no_threads_unless_asked_to(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    TextEncoder(path(VOCABULARIES[0]))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    TextEncoder(path(VOCABULARIES[0]))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "true"


@pytest.fixture()
def docs(spark):
    # Made-up rows: odd texts, a repeated row, a row without an id, and clashing column names.
    rows = [(k, t, "x", 1, 2) for k, t in enumerate(ODD)] + [(3, ODD[3], "x", 1, 2), (None, "lost", "x", 1, 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, start int, length int")


def expected(docs, name):
    whole = TextEncoder(path(name)).encode_whole
    return [(r.doc_id, (whole(r.text) if r.text else b"") + bytes(4)) for r in docs.collect()]


def test_token_shards_round_trip(spark, docs, scratch):
    manifest = write_token_shards(docs.repartition(3), scratch, path(VOCABULARIES[0]))
    got = sorted(read_token_shards(spark, manifest).collect(), key=lambda r: r.start)
    want = expected(docs, VOCABULARIES[0])
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter(want)
    assert [r.doc_id for r in got] == sorted((i for i, _ in want), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    shard = next(r.path for r in manifest.collect() if read_document(r.path, 11) is not None)
    assert read_document(shard, 11).tobytes() == dict(want)[11]
    assert read_document(shard, 999) is None
    empty = write_token_shards(docs.where("false"), scratch + "/none", path(VOCABULARIES[0]))
    assert read_token_shards(spark, empty).count() == 0


def check_packed(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(places)


def test_packing_places_every_piece(spark, docs):
    pieces = token_pieces(docs.repartition(3), path(VOCABULARIES[1]), capacity=64)
    rows = pack(pieces, capacity=64).collect()
    sequences = check_packed(rows, 64)
    assert sequences <= -(-sum(r.length for r in rows) // 64) + 1
    whole = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id not in (3, None):
            assert r.start == len(whole[r.doc_id]) // 4 and r.start == 64 * r.piece
            whole[r.doc_id] += bytes(r.ids)
    assert {i: zlib.crc32(b) for i, b in whole.items()} == {
        i: zlib.crc32(b) for i, b in expected(docs, VOCABULARIES[1]) if i not in (3, None)}
    assert pack(token_pieces(docs.where("false"), path(VOCABULARIES[1]))).count() == 0


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_plan_places_all_lengths(counts):
    rows = [type("R", (), {"sequence_id": s + k, "offset": o, "length": n})
            for n, _, times, s, o in plan_slots(counts, 20) for k in range(times)]
    assert Counter(r.length for r in rows) == Counter(counts)
    check_packed(rows, 20)


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_plan_needs_no_more_sequences_than_best_fit_piece_by_piece(counts):
    rooms = []
    for n in sorted(Counter(counts).elements(), reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 20) - n)
    planned = {s + k for _, _, times, s, _ in plan_slots(counts, 20) for k in range(times)}
    assert len(planned) <= len(rooms)
