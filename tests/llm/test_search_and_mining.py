"""Lexical search, hard negatives and secret scans, against brute force and known structures."""

import base64
import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.llm.hard_negatives import mine_hard_negatives, score_limits
from tripcast.llm.lexical_search import search
from tripcast.llm.secret_scan import find_secrets, scan_secrets

CLASHING = "rank int, score double, width int, secrets string, anchor int, _query int"


def brute_force_search(docs, queries, k):
    """Scores by the definition, with plain integers over every pair."""
    def terms(t):
        low = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    counted = [(i, Counter(terms(t))) for i, t in docs]
    held = [c for _, c in counted if c]
    n_docs, total = len(held), sum(sum(c.values()) for c in held)
    df = Counter(t for c in held for t in c)
    out = set()
    for q, text in set(queries):
        scored = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if s > 0:
                scored.append((-s, i is None, i))
        out |= {(q, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k])}
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéß", k=3)) for _ in range(300)]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([3, 20, 80])))) for k in range(400)]
    docs += [(900 - k, docs[7][1]) for k in range(30)]  # equal scores
    docs += [(1000, None), (1001, ""), (1002, "?! --"), (None, docs[9][1]), (1003, (docs[3][1] + " ") * 3000),
             (1004, docs[5][1].upper()), (5, docs[5][1])]
    queries = [(k, docs[7 * k][1]) for k in range(12)]
    queries += [(50, None), (51, ""), (52, "unheardof"), (53, "abc abc Abc, " + docs[1][1]), (None, docs[2][1]), queries[0]]
    return docs, queries


def test_search_equals_brute_force(spark, corpus):
    docs, queries = corpus
    table = spark.createDataFrame([(*d, 1, 0.5, 2, "x", 3, 4) for d in docs], "doc_id bigint, text string, " + CLASHING)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    want = brute_force_search(docs, queries, 10)
    got = [tuple(r) for r in search(table.repartition(3), asked).collect()]
    assert len(got) == len(want) and set(got) == want
    # many blocks of queries give the same
    assert {tuple(r) for r in search(table, asked, query_bytes=2000).collect()} == want
    assert search(table.where("false"), asked).count() == 0
    assert search(table, asked.where("false")).count() == 0


def brute_force_negatives(rows):
    """Hard negatives by the definition; each row is (id, vector, label)."""
    ok = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
          if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, v, y) in enumerate(ok):
        if i is None or i % 5:
            continue
        scores = sorted((-sum(p * q for p, q in zip(v, w)), math.inf if j is None else j, b, z == y)
                        for b, (j, w, z) in enumerate(ok) if b != a)
        for p, pid, _, _ in [s for s in scores if s[3]][:5]:
            near = [s for s in scores if not s[3] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(i, pid, r + 1, j, -p, -s) for r, (s, j, _, _) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 8))
    rows = []
    for k in range(300):
        v = middles[k % 6] + rng.normal(size=8) * rng.choice([0.05, 1.0])
        rows.append((k, [float(x) for x in v / np.linalg.norm(v)], int(rng.integers(0, 4))))
    rows += [(400 + k, rows[10][1], k % 3) for k in range(40)]  # ties
    rows += [(500, None, 1), (505, [None] * 8, 1), (510, [math.nan] * 8, 1), (515, [math.inf] * 8, 2), (520, rows[0][1], None),
             (525, [0.0] * 8, 1), (530, [0.5, 0.5], 1), (None, rows[3][1], 2), rows[5], (535, [3e5] * 8, 3), (540, [], 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                  "vec_id bigint, embedding array<double>, label int, anchor int, row int")

    def mined(df, **sizes):
        found = mine_hard_negatives(df, F.col("vec_id") % 5 == 0, **sizes).collect()
        return sorted(tuple(math.inf if v is None else v for v in r) for r in found)

    want = brute_force_negatives(rows)
    assert len(want) > 500
    assert mined(table) == want
    assert mined(table.repartition(5), block_rows=120, tile_rows=25, references=3) == want
    assert mined(table.where("false")) == []


def test_score_limits_hold_all_scores():
    rng = np.random.default_rng(8)
    from tripcast.llm.hard_negatives import angles_to, reference_directions
    vectors = np.floor(256 * (rng.normal(size=(1, 6)) + 0.3 * rng.normal(size=(200, 6))))
    references = reference_directions(vectors, 4)
    norms, angles = angles_to(vectors, references)
    least, most = score_limits(angles, norms, angles[:50].min(axis=0), angles[:50].max(axis=0), norms[:50].min(), norms[:50].max())
    scores = vectors @ vectors[:50].T
    assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()


# --- Keys and tokens below are made up for the tests: they hold random bytes and open nothing.


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x80 + (size.bit_length() + 7) // 8]) + size.to_bytes((size.bit_length() + 7) // 8, "big")
    return bytes([tag]) + head + body


def made_up_keys():
    noise = random.Random(1).randbytes
    numbers = [der(2, b"\x01" + noise(n)) for n in (128, 3, 128, 64, 64, 64, 64, 64)]
    rsa = der(0x30, der(2, b"\0"), *numbers)
    wrapped = der(0x30, der(2, b"\0"), der(0x30, der(6, noise(9)), der(5)), der(4, rsa))
    short = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, noise(32))))
    curve = der(0x30, der(2, b"\1"), der(4, noise(32)), der(0xA0, der(6, noise(8))))
    return [rsa, wrapped, short, curve]


def test_keys_are_confirmed_by_their_lengths():
    for key in made_up_keys():
        body = base64.b64encode(key).decode()
        lines = "\n".join(body[k:k + 64] for k in range(0, len(body), 64))
        for form in (body, lines, lines.replace("\n", "\\n"), key.hex()):
            text = f"Grüße 🙂 {form} and then more"
            keys = [s for s in find_secrets(text) if s.kind == "key"]
            assert [text[s.start:s.end] for s in keys] == [form]
        damaged = bytearray(key)
        damaged[3] ^= 0x15  # a wrong length
        assert not [s for s in find_secrets(base64.b64encode(damaged).decode()) if s.kind == "key"]
        file = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
        twice = base64.b64encode(file.encode()).decode()
        assert [(s.start, s.end) for s in find_secrets(f"data: {twice}") if s.kind == "key"] == [(6, 6 + len(twice))]


def test_openssh_keys_are_confirmed():
    def field(b):
        return len(b).to_bytes(4, "big") + b

    public = field(b"ssh-ed25519") + field(b"p" * 32)
    key = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(public) + field(b"s" * 136)
    body = base64.b64encode(key).decode()
    assert [(s.kind, s.start, s.end) for s in find_secrets(f"x {body}\n-----END")] == [("key", 2, 2 + len(body))]
    assert not find_secrets(base64.b64encode(key[:60]).decode())


def test_signed_tokens_need_a_header():
    def part(x):
        return base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")

    good = ".".join([part({"alg": "HS256", "typ": "JWT"}), part({"sub": "someone"}), "c2lnbmF0dXJl"])
    assert [(s.kind, s.start, s.end, s.detail) for s in find_secrets("a " + good)] == [("signed", 2, 2 + len(good), "HS256")]
    for bad in (".".join([part({"typ": "x"}), part({}), "abc"]), ".".join([part({"alg": "HS256"}), part({}), ""]),
                "eyJhbGciOiJub3.not.json", "eye.level.view ewer.than.most"):
        assert not find_secrets(bad)


def test_patterns_and_odd_rows(spark):
    hexes, access = "0123456789abcdef01234567", "AKIA" + "Q7" * 8
    text = f"é🙂 My_Password = 'hunter42' {access}1 {hexes} toKen:abcde api-key=1 {hexes[:-1]} paſsword=secretive"
    base = [(s.kind, text[s.start:s.end]) for s in find_secrets(text)]
    assert base == [("assign", "Password = 'hunter42"), ("access", access + "1"), ("hex", hexes)]
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "word " * 200_000 + hexes)]
    table = spark.createDataFrame([(*r, 1, 0.5, 2, "x", 3, 4) for r in rows], "doc_id bigint, text string, " + CLASHING)
    got = {(r.doc_id, len(r.secrets)) for r in scan_secrets(table).collect()}
    assert got == {(1, 3), (None, 3), (2, 0), (3, 0), (4, 1)} and scan_secrets(table).count() == 6
    assert scan_secrets(table.where("false")).count() == 0
