import random
import re
from itertools import combinations

import numpy as np
import pytest

from tripcast.llm.components import connected_components
from tripcast.llm.decontamination import common_subsequence, find_leaks
from tripcast.llm.fingerprints import PrefixHashes, fingerprint, fingerprint_edits, likeness
from tripcast.llm.jaccard import similar_documents
from tripcast.llm.licenses import patience_align, scan_licenses
from tripcast.llm.quality import fit_additive_model, score_quality, train_quality_model

SCHEMA = "doc_id bigint, text string, links int, group int, node int, score double"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: near copies of one text, exact copies, and odd ones."""
    rng = random.Random(3)
    base, out = words(rng, 120), []
    for _ in range(40):
        copy = list(base)
        for k in rng.sample(range(120), rng.randint(0, 5)):
            copy[k] = "changed"
        out.append(" ".join(copy))
    out += [" ".join(words(rng, 60)) for _ in range(10)]
    return out + [out[45], out[45].upper(), "", None, "!!", "two words", "Two, words", "x " * 3000]


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(k, t, 0, 0, 0, 0.0) for k, t in enumerate(texts)], schema)


def test_similar_documents_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else {t or ""})
    links, group = [0] * len(sets), list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = sorted(similar_documents(frame(spark, texts)).collect())
    assert [(r.doc_id, r.class_id, r.links) for r in got] == list(zip(range(len(sets)), group, links))
    assert similar_documents(frame(spark, texts).where("false")).count() == 0


def test_components_of_a_chain_and_a_loop(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {k: 0 for k in range(31)} | {50: 50, 51: 50, 52: 50}


def test_leaks_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(5)
    items = [" ".join(words(rng, 30)) + ". " + " ".join(words(rng, 4)) for _ in range(8)]
    clean = [" ".join(words(rng, 200)) for _ in range(60)]
    docs = list(clean) + [None, "", "   "]
    truth = set()
    for k, item in enumerate(items):
        w = item.split()
        if k % 2:  # reworded: some words dropped, some added
            w = [x for n, x in enumerate(w) if n % 6 != 3 or n > 28]
            w.insert(9, "added")
        truth.add((len(docs), k))
        docs.append(clean[k][:400] + " " + " ".join(w).upper() + " " + clean[k][400:])
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id bigint, text string")
    got = find_leaks(frame(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == truth
    assert find_leaks(frame(spark, docs), bench.where("false")).count() == 0
    assert find_leaks(frame(spark, docs).where("false"), bench).count() == 0


def test_very_short_and_very_long_benchmark_texts_are_found(spark):
    rng = random.Random(8)
    common = words(rng, 400)  # made-up words that all texts share
    prose = lambda n: " ".join(rng.choices(common, k=n))
    items = [prose(5), prose(5), prose(8), prose(1000), prose(1000), prose(30)]
    clean = [prose(300) for _ in range(60)]
    docs = clean + [prose(150) + " " + item + " " + prose(150) for item in items]
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, docs), bench).collect()}
    assert got == {(60 + k, k) for k in range(len(items))}


def test_common_subsequence_equals_the_table_method():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 5, 12), rng.integers(-1, 5, 20)
        table = np.zeros((13, 21), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = table[i - 1, j - 1] + 1 if x == y else max(table[i - 1, j], table[i, j - 1])
        assert common_subsequence(a, b) == table[-1, -1]


def test_prefix_hashes_answer_span_questions():
    rng = random.Random(2)
    a = PrefixHashes("".join(rng.choices("ab\U0001f600", k=300)))
    b = PrefixHashes("".join(map(chr, a.codes[:200])) + "z" + "".join(map(chr, a.codes[200:])))
    assert a.common_extension(b) == 200 and a.common_extension(b, 200, 201) == 100
    assert a.span(5, 50) == b.span(5, 50) and a.span(250, 260) == b.span(251, 261)
    assert a.span(0, 10) != a.span(1, 11) or a.codes[:11].max() == a.codes[:11].min()


def test_fingerprints_follow_the_edits(spark, texts):
    got = {r.doc_id: r for r in fingerprint_edits(frame(spark, texts)).collect()}
    assert sorted(got) == list(range(len(texts)))
    mark = lambda t: fingerprint(PrefixHashes(t))
    for k, r in got.items():
        own, following = texts[k] or "", texts[k - 1] or ""  # the one before the first is the last
        edited = own[:len(own) - len(own) // 3] + following[:len(own) // 3]
        assert (r.n_chars, r.fingerprint, r.edited_fingerprint) == (len(own), mark(own), mark(edited))
        assert r.near_edited == likeness(mark(own), mark(edited)) and 0 <= r.near_next <= 1
        if len(own) > 100:
            assert r.near_edited > 0.4
    assert likeness(mark(""), mark("")) == 1 and likeness(mark(""), mark("a")) == 0
    assert fingerprint_edits(frame(spark, texts).where("false")).count() == 0


def test_license_notices_survive_rewrapping(spark):
    rng = random.Random(4)
    filler = " ".join(words(rng, 300)) + " the of and to this "
    docs = [filler + "Licensed under the\n  APACHE License -- version 2.0. " + filler,
            "Released under the MIT License. Released under the MIT License.",
            "Licensed under CC BY-NC 4.0", filler * 20, "", None]
    got = scan_licenses(frame(spark, docs)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (0, "Apache-2.0"), (1, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0")]
    first = next(r for r in got if r.doc_id == 0)
    assert docs[0][first.start_char:first.end_char].startswith("Licensed under")
    assert patience_align([1, 2, 3, 9, 4], [1, 3, 2, 9, 4]) in (
        [(0, 0), (1, 2), (3, 3), (4, 4)], [(0, 0), (2, 1), (3, 3), (4, 4)])


def test_neighbouring_licenses_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    clauses = ["Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met:\n",
               "{}Redistributions of source code must retain the above copyright notice, this list of conditions and "
               "the following disclaimer.\n",
               "{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
               "and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution.\n",
               "{}Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
               "products derived from this software without specific prior written permission.\n"]
    bsd = lambda n, *marks: "".join(c.format(m) for c, m in zip(clauses[:n + 1], ("", *marks)))
    texts = {
        "GPL-2.0": header.format("program", "General Public License", "2"),
        "GPL-3.0": header.format("program", "General Public License", "3"),
        "AGPL-3.0": header.format("program", "Affero General Public License", "3"),
        "LGPL-2.1": header.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": header.format("program", "Lesser General Public License", "3"),
        "BSD-2-Clause": bsd(2, "1. ", "2. "), "BSD-3-Clause": bsd(3, "1. ", "2. ", "3. "),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all "
               "copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO "
               "THIS SOFTWARE",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse "
                   "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Unlicense": "This is free and unencumbered software released into the public domain."}
    marked = {"BSD-2-Clause": bsd(2, "* ", "* "), "BSD-3-Clause": bsd(3, "* ", "* ", "* ")}
    cases = [*texts.items(), *marked.items()]
    got = scan_licenses(frame(spark, [t for _, t in cases])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(k, name) for k, (name, _) in enumerate(cases)]


def test_quality_model_learns_and_scores_odd_texts(spark):
    rng = random.Random(6)
    # Made-up texts: plain prose is good, symbols after every word are not.
    rows = [(k, " ".join(w + "%$#" * (k % 3 == 0) for w in words(rng, 50)) + ".", int(k % 3 != 0))
            for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id < 200")
    model = train_quality_model(docs.drop("quality"), labels)
    scored = score_quality(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.95
    odd = score_quality(spark.createDataFrame([(None,), ("",), ("x" * 10 ** 6,)], "text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    constant = train_quality_model(docs.drop("quality"), labels.where("false"))
    assert score_quality(docs, constant).selectExpr("count(distinct score)").first()[0] == 1


def test_pairwise_tables_learn_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.9
