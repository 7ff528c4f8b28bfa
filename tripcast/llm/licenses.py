"""Find license notices in documents by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.")
_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction")
_RIGHTS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so")
_USE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted")
_AS_IS = " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"


def _listed(terms: str) -> list[str]:
    """Terms with numbered conditions, and the same with other marks or none."""
    return [terms, re.sub(r" [1-4]\. ", " ", terms)]


def _gnu(name: str, version: str, date: str, what: str = "program") -> list[str]:
    """What names a GNU license: the notice, the standard headers and the head of the license text."""
    terms = (f"you can redistribute it and/or modify it under the terms of the GNU {name} as published "
             "by the Free Software Foundation")
    return [f"This work is licensed under the GNU {name}, version {version}",
            f"This {what} is free software: {terms}, either version {version} of the License",
            f"This {what} is free software: {terms}, version {version} of the License",
            f"GNU {name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc."]


# Notices by SPDX identifier: what projects and pages commonly write, standard
# headers, the terms of short licenses, and the heads of long license texts.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
        "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        _PERMISSION,
        _PERMISSION + _RIGHTS + ", subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software."],
    "MIT-0": [_PERMISSION + _RIGHTS + ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", *_listed(_REDISTRIBUTION)],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License", *_listed(_REDISTRIBUTION + " 3." + _NO_ENDORSEMENT)],
    "BSD-4-Clause": _listed(
        _REDISTRIBUTION + " 3. All advertising materials mentioning features or use of this software "
        "must display the following acknowledgement: This product includes software developed by the "
        "organization. 4." + _NO_ENDORSEMENT),
    "ISC": [
        "Licensed under the ISC License",
        _USE + ", provided that the above copyright notice and this permission notice appear in all "
        "copies." + _AS_IS],
    "0BSD": [_USE + "." + _AS_IS],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
        "of the software and accompanying documentation covered by this license"],
    "GPL-1.0": _gnu("General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": _gnu("Free Documentation License", "1.2", "November 2002", "document"),
    "GFDL-1.3": _gnu("Free Documentation License", "1.3", "3 November 2008", "document"),
    "Artistic-1.0": ["The \"Artistic License\" Preamble The intent of this document is to state the "
                     "conditions under which a Package may be copied"],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or "
        "legal entity that creates, contributes to the creation of, or owns Covered Software."],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0",
        "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS "
        "ECLIPSE PUBLIC LICENSE"],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS "
        "ECLIPSE PUBLIC LICENSE"],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
        "Creative Commons Legal Code CC0 1.0 Universal"],
    "Proprietary": ["All rights reserved"],
}
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    NOTICES[f"CC-{_short}-4.0"] = [
        f"Licensed under CC {_short} 4.0",
        f"This work is licensed under a Creative Commons {_long} 4.0 International License"]

# Words that tell a license from its neighbours: a notice matches only where
# the text has the same ones in the same order.
TELLING = ("lesser library affero sharealike noncommercial noderivatives sa nc nd "
           "v1 v2 v3 1 2 3 4 5 advertising endorse").split()

FINDINGS = ("doc_id bigint, license string, coverage double, matched_words int, "
            "start_char bigint, end_char bigint, notice string")


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching positions of two word lists, in order.

    Equal ends are matched first.  Of the rest, words that occur once in both
    lists are anchors; the longest run of anchors that ascends in both is kept,
    and the gaps between them are aligned the same way.
    """
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        tails, ends, before = [], [], []  # longest ascending run of positions in b
        for k, (_, at) in enumerate(anchors):
            n = bisect_left(tails, at)
            before.append(ends[n - 1] if n else -1)
            tails[n:n + 1], ends[n:n + 1] = [at], [k]
        k, right = (ends[-1] if ends else -1), (a1, b1)
        while k >= 0:
            at = anchors[k]
            matches.append(at)
            todo.append((at[0] + 1, right[0], at[1] + 1, right[1]))
            right, k = at, before[k]
        if anchors:
            todo.append((a0, right[0], b0, right[1]))
    return sorted(matches)


class _Notices:
    """Notices as word codes, and the search for them in one text."""

    def __init__(self, notices: dict[str, list[str]], min_coverage: float):
        self.codes: dict[str, int] = {}
        self.min_coverage = min_coverage
        self.notices = [(license, text, [self.codes.setdefault(w, len(self.codes))
                                         for w in _WORD.findall(text.lower())])
                        for license, texts in notices.items() for text in texts]
        self.telling = {self.codes.setdefault(w, len(self.codes)) for w in TELLING}
        self.has = np.zeros((len(self.notices), len(self.codes) + 1), dtype=np.float32)
        for k, (_, _, words) in enumerate(self.notices):
            self.has[k, words] = 1
        self.least = np.array([len(set(w)) - (1 - min_coverage) * len(w) for _, _, w in self.notices])

    def find(self, text: str) -> list[tuple]:
        """Notices in a text, without overlaps: of two, the one with more matched words stays."""
        other = len(self.codes)
        lower = text.lower()
        codes = np.array([self.codes.get(w, other) for w in _WORD.findall(lower)], dtype=np.int64)
        # A text that lacks more of a notice's words than may be missing cannot hold it.
        present = np.bincount(codes, minlength=other + 1) > 0
        present[other] = False
        found = []
        for k in np.flatnonzero(self.has @ present >= self.least - 1e-6):
            found += self._align(k, codes)
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(lower)]
        kept: list[tuple] = []
        for matched, coverage, start, end, k in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(end < s or start > e for _, _, s, e, _ in kept):
                kept.append((matched, coverage, start, end, k))
        return [(self.notices[k][0], coverage, matched, spans[start][0], spans[end][1],
                 self.notices[k][1]) for matched, coverage, start, end, k in sorted(kept, key=lambda f: f[2])]

    def _tells(self, codes: list[int]) -> list[int]:
        return [c for c in codes if c in self.telling]

    def _align(self, k: int, codes: np.ndarray) -> list[tuple]:
        """Places where the text follows a notice closely."""
        words = self.notices[k][2]
        n, width = len(words), len(words) + max(2, len(words) // 4)
        hits = np.concatenate([[0], np.cumsum(self.has[k, codes])])
        starts = np.arange(len(codes))
        dense = hits[np.minimum(starts + width, len(codes))] - hits[:-1]
        places = starts[(dense >= self.min_coverage * n - 1e-6) & (self.has[k, codes] > 0)]
        found, after = [], 0
        for start in places.tolist():
            if start < after:
                continue
            matches = patience_align(codes[start:start + width].tolist(), words)
            if len(matches) >= self.min_coverage * n - 1e-6:
                first, last = start + matches[0][0], start + matches[-1][0]
                if self._tells(codes[first:last + 1].tolist()) == self._tells(words):
                    found.append((len(matches), len(matches) / n, first, last, k))
                    after = last + 1
        return found


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                  doc_id: str = "doc_id", text: str = "text", min_coverage: float = 0.9) -> DataFrame:
    """License notices in whole texts, with how much of the notice is there and where.

    Wherever enough of a notice's words stand close together, text and notice
    are aligned; at least ``min_coverage`` of the notice's words must match in
    order, and all ``TELLING`` words, such as versions, must be the same.  A row per occurrence, so a document with two notices has two rows,
    and one without any, or with a null text, has none.  Repeated rows are
    scanned each; punctuation, case and white space do not matter.
    """
    notices = NOTICES if notices is None else notices

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _Notices(notices, min_coverage)
        for batch in batches:
            rows = [(i, *f) for i, t in zip(batch["doc_id"], batch["text"]) for f in scanner.find(t)]
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in FINDINGS.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where(
        "text IS NOT NULL").mapInPandas(run, FINDINGS)
