import os
from collections import defaultdict

from corpus_pipeline import keep_one_of_each, run
from tripcast.llm.tokens import TextEncoder


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up documents: repeated rows, null ids, and a near copy under a kept document's id.
    long = " ".join(f"word{k}" for k in range(100))
    rows = [(None, "a text of its own without an id"), (None, "another text that has no id"),
            (5, "delivered twice with one id"), (5, "delivered twice with one id"),
            (7, long), (3, long + " end"), (3, "shares its id with a near copy"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[k] for k in (0, 1, 2, 5, 6)]))


def test_whole_pipeline_on_odd_rows(spark, data_dir):
    """Nulls and repeated rows pass all stages; what is packed is whole, free of copies and of leaks."""
    tables = f"{data_dir}/odd"
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    docs, rows = read("documents").select("doc_id", "text").collect(), run(spark, tables).collect()
    places, kept = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        kept[r.doc_id].append((r.start, r.length, bytes(r.ids)))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = defaultdict(dict)
    for r, ids in zip(docs, encoder.encode([d.text for d in docs])):
        texts[r.doc_id][ids + bytes(4)] = r.text or ""
    benchmark = [r.text for r in read("benchmark").collect() if r.text]
    found = []
    for doc_id, pieces in kept.items():
        if doc_id is None or sum(start == 0 for start, _, _ in pieces) > 1:
            continue  # pieces of rows that share an id cannot be told apart
        text = texts[doc_id][b"".join(ids for _, _, ids in sorted(pieces))]
        assert not any(b in text for b in benchmark)
        found.append(text)
    assert len(found) == len(set(found)) and len(found) > len(texts) / 4
