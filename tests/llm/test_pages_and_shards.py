import base64
import gzip
import hashlib
import io
import zipfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.llm.archives import read_archives, read_record, write_archives, zip_members
from tripcast.llm.sharding import extendible_shards, write_shards
from tripcast.llm.storage import saved
from tripcast.llm.url_filter import Rule, judge_urls, propagate

PAGES = "page_id bigint, url string, html string, host string, digest string"


@pytest.mark.parametrize("least", [0, 3])
def test_archives_round_trip(spark, scratch, least):
    # Made-up pages: repeated, null, empty and non-ASCII payloads, odd urls.
    rows = [(1, "http://a/\r\nx%20", "same"), (2, None, "same"), (3, "http://b/\u00e9", "same"), (4, "u", None),
            (5, "", ""), (6, "u", "\u00e9\r\n\r\n\u00e9"), (7, "u", "y" * 100_000)]
    pages = spark.createDataFrame([(*r, "h", "d") for r in rows], PAGES)
    packages = write_archives(pages.repartition(2), scratch, min_revisit_bytes=least)
    got = {int(r.page_id): r for r in read_archives(packages, block_bytes=100).collect()}
    assert len(got) == 7 and packages.agg(F.sum("records")).first()[0] == 7
    refers = {1: "3", 2: "3"} | ({4: "5"} if not least else {})
    for page, url, html in rows:
        data, r = (html or "").encode(), got[page]
        assert (r.url, r.payload_bytes, r.refers_to) == (url, len(data), refers.get(page))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None if page in refers else bytes(r.payload) == data
    found = [read_record(p.path, "6") for p in packages.collect()]
    assert [f["payload"] for f in found if f] == ["\u00e9\r\n\r\n\u00e9".encode()]
    assert read_archives(write_archives(pages.where("false"), scratch + "/none")).count() == 0


def test_packages_of_other_writers(spark, scratch):
    # A made-up package: two WARC files, other record types, a plain body, an index with keys and times.
    def record(kind, name, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id: <urn:uuid:{name}>", *more,
                f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    first = [record("warcinfo", "i", b"software: x\r\n"), record("request", "q", b"GET / HTTP/1.1\r\n\r\n", http),
             record("response", "a", b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\nhello", http, "WARC-Target-URI: http://a/")]
    second = [record("response", "b", b"v=1", "Content-Type: text/dns"),
              record("revisit", "c", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:a>")]
    line = 'a)/ 20200101000000 {"url": "http://a/", "offset": "%d", "length": "%d", "filename": "x.warc.gz"}'
    with zipfile.ZipFile(scratch + "/p.wacz", "w") as z:
        z.writestr("archive/x.warc.gz", b"".join(first))
        z.writestr("archive/y.warc.gz", b"".join(second))
        z.writestr("indexes/index.cdx.gz", gzip.compress((line % (len(first[0] + first[1]), len(first[2]))).encode()))
    got = read_archives(spark.createDataFrame([(scratch + "/p.wacz",)], "path string"), block_bytes=7).collect()
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in got] == [
        ("urn:uuid:a", "response", None, 5, b"hello"), ("urn:uuid:b", "response", None, 3, b"v=1"),
        ("urn:uuid:c", "revisit", "urn:uuid:a", None, None)]
    assert read_record(scratch + "/p.wacz", url="http://a/")["payload"] == b"hello"


class _File(io.BytesIO):
    def size(self):
        return len(self.getbuffer())


def test_zip_directory_with_comment_and_64_bit_count():
    buffer = _File()
    with zipfile.ZipFile(buffer, "w") as z:
        for k in range(70_000):  # more members than 16 bits count
            z.writestr(zipfile.ZipInfo(f"m{k}"), b"%d" % k)
        z.comment = b"PK\5\6 not the end"
    members = zip_members(buffer)
    assert len(members) == 70_000
    at, size = members["m69999"]
    assert buffer.getvalue()[at:at + size] == b"69999"


def test_rules_and_propagation(spark):
    rules = [Rule("block", "net"), Rule("allow", "ok.net", "/en/"), Rule("allow", "org")]
    to = lambda host: f'<a class="x" href="https://{host}/p">l</a>'
    rows = [(1, "http://Bad.net/x?q", ""), (2, "https://ok.net/en/1#a", ""), (3, "http://farm.com/", to("bad.net")),
            (4, "http://fine.com", to("good.org")), (5, "http://good.org/", to("fine.com")), (6, None, None),
            (7, "no scheme", "x"), (8, "http://bad.net", None), (8, "http://bad.net", None),
            (9, "a://b.c/d://e", "")]
    pages = spark.createDataFrame([(*r, "h", "d") for r in rows], PAGES)
    got = sorted(tuple(r)[:5] for r in judge_urls(pages, rules).collect() if r.page_id != 8)
    assert got == [
        (1, "bad.net", "/x", "net/", "block"), (2, "ok.net", "/en/1", "ok.net/en/", "allow"),
        (3, "farm.com", "/", None, "block"), (4, "fine.com", "", None, "allow"),
        (5, "good.org", "/", "org/", "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (9, "b.c", "/d://e", None, "allow")]
    assert judge_urls(pages, rules).where("page_id = 8 AND verdict = 'block'").count() == 2
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_hosts_that_link_to_a_much_linked_blocked_host_are_blocked(spark):
    to = lambda *hosts: "".join(f'<a href="http://{h}/">l</a>' for h in hosts)
    # Made-up hosts: 40 link to the blocked one only, others link to some of them.  Lists also
    # link there; half of them are linked to by a trusted host, and nothing speaks for the others.
    rows = [(0, "http://bad.net/", to("fine0.com", "fine1.com"))]
    rows += [(k, f"http://farm{k}.com/", to("bad.net")) for k in range(1, 41)]
    rows += [(k, f"http://fan{k}.com/", to("farm1.com", "farm2.com")) for k in range(41, 50)]
    rows += [(k, f"http://list{k}.com/", to("bad.net", *(f"fine{n}.com" for n in range(9)))) for k in range(50, 56)]
    rows += [(56, "http://good.org/", to("list53.com", "list54.com", "list55.com")), (57, "http://fine0.com/", "")]
    pages = spark.createDataFrame([(*r, "h", "d") for r in rows], PAGES)
    got = {r.page_id: r.verdict for r in judge_urls(pages, [Rule("block", "net"), Rule("allow", "org")]).collect()}
    assert got == {k: "block" if k < 53 else "allow" for k in range(58)}


def test_ranks_equal_page_rank_by_matrix(spark):
    rng = np.random.default_rng(6)
    n, damping = 30, 0.85
    links = np.triu(rng.random((n, n)) < 0.1, 1) | (rng.random((n, n)) < 0.05)
    np.fill_diagonal(links, False)
    trusted, blocked = (rng.random(n) < 0.2).astype(float), (rng.random(n) < 0.2).astype(float)
    edges = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in zip(*np.nonzero(links))], "source string, target string")
    seeds = spark.createDataFrame([(f"h{k}", float(trusted[k]), float(blocked[k])) for k in range(n)],
                                  "host string, trusted double, blocked double")

    def rank(graph, start):
        step = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(np.eye(n) - damping * step.T, (1 - damping) * start)

    got = {r.host: (r.trust, r.distrust) for r in propagate(seeds, edges, damping, 60).collect()}
    trust, distrust = rank(links.astype(float), trusted), rank(links.T.astype(float), blocked)
    assert np.allclose([got[f"h{k}"] for k in range(n)], np.stack([trust, distrust], axis=1), atol=1e-3)


def test_shards_fit_their_limit(spark):
    # A third of all rows has one key, one row is larger than a shard, some have no key or size.
    rows = [(k if k % 3 else 7, k % 50 * 10) for k in range(900)] + [(5000, 9000), (None, 10), (None, None)]
    frame = spark.createDataFrame([(*r, "s") for r in rows], "k bigint, n bigint, extra string")
    got = extendible_shards(frame, "k", "n", 2000).collect()
    assert sorted((r.k or -1, r.n or 0) for r in got) == sorted((k or -1, n or 0) for k, n in rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.n or 0)
        assert r.extra == "s"
    assert all(sum(s) <= 2000 or len(s) == 1 for s in shards.values())
    assert all(r.shard_bytes == sum(shards[r.shard]) and r.shard_rows == len(shards[r.shard]) for r in got)
    plain = sorted(s for s in shards if "+" not in s)
    assert not any(b.startswith(a) for a, b in zip(plain, plain[1:]))
    assert extendible_shards(frame.where("false"), "k", "n", 2000).count() == 0


@pytest.mark.parametrize("limit", [2000, 10 ** 9])
def test_whole_documents_are_in_shard_files(spark, scratch, limit):
    # Made-up documents: a third share one id and text, one is larger than a shard, some lack id or text.
    rows = [(k, "text %d " % k * (k % 20), "s") if k % 3 else (7, "same" * 20, "s") for k in range(300)]
    rows += [(5000, "\u00e9" * 3000, "s"), (None, "no id", None), (None, None, "s")]
    docs = saved(spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3), "docs")
    got = write_shards(docs, scratch + "/shards", limit).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.text, r.source) for r in got), key=order) == sorted(rows, key=order)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(len((r.text or "").encode()))
    assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
    files = list(Path(scratch, "shards").glob("shard=*/*.parquet"))
    assert len(files) == len(shards) and (len(shards) > 10 or limit > 2000)


def test_shards_hold_documents_with_a_column_of_that_name(spark, scratch):
    rows = [(k, "x" * 50, f"own{k}", k) for k in range(60)]
    docs = saved(spark.createDataFrame(rows, "doc_id bigint, text string, Shard string, _size int"), "docs")
    got = write_shards(docs, scratch + "/shards", 500)
    assert sorted(tuple(r)[:4] for r in got.collect()) == rows
    assert got.columns[4] == "shard_" and got.groupBy("shard_").count().where("count > 10").count() == 0


def test_directory_splits_only_what_is_too_large(spark):
    rows = [(k, k * 37 % 400) for k in range(500)]
    frame = spark.createDataFrame(rows, "k bigint, n bigint")
    bits = {r.k: format(r.h & (1 << 64) - 1, "064b") for r in frame.select("k", F.xxhash64("k").alias("h")).collect()}

    def split(keys, depth, least):
        if depth >= least and (sum(rows[k][1] for k in keys) <= 3000 or len(keys) == 1):
            return {k: bits[k][:depth] for k in keys}
        halves = [[k for k in keys if bits[k][depth] == b] for b in "01"]
        return {k: s for half in halves if half for k, s in split(half, depth + 1, least).items()}

    least = int(np.ceil(np.log2(sum(n for _, n in rows) / 3000)))
    got = {r.k: r.shard for r in extendible_shards(frame, "k", "n", 3000).collect()}
    assert got == split([k for k, _ in rows], 0, least)
