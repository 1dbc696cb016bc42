"""The whole pipeline on small, made-up tables with odd rows, and benchmark matches against all windows."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from farebox.llm import contamination

SCHEMA = "doc_id long, text string, lang string, _doc string, _spans string, spans int, doc int"


def _tables(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_keeps_clean_documents_and_stores_ids(spark, tmp_path):
    rng = random.Random(9)
    words = ["the", "of", "and", "to", "in", *("".join(rng.choices("abcdeimnorst", k=rng.randrange(3, 9))) for _ in range(600))]
    make = lambda n: " ".join(rng.choices(words, k=n))
    clean, item, passage = {i: make(80) for i in range(12)}, make(30), make(40)
    texts = clean | {20: clean[3], 21: clean[4].replace("the", "a", 1), 22: f"{make(50)} {item} {make(50)}", 23: f"{make(60)} {passage}", 24: f"{passage} {make(60)}",
                     30: None, 31: "", 32: "one two", None: make(70)}
    rows = [(i, t, "en", "d", "s", 1, 2) for i, t in texts.items()]
    got = corpus_pipeline.run(spark, _tables(spark, tmp_path, rows, [(1, item), (2, None)])).collect()
    lengths = {}
    for r in got:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert {r.doc_id for r in got} == {*clean, 23, 24, None} and max(lengths.values()) <= 1024


def test_pipeline_takes_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).count() == 0


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_benchmark_matches_agree_with_all_windows(spark, monkeypatch, at_once):
    """Items are found whole or lightly edited, and weighed alike whether they fit into one part or not."""
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randrange(3, 9))) for _ in range(400)]
    make = lambda n: rng.choices(words, k=n)
    common = make(8)
    items = {i: make(22) + common for i in range(15)} | {15: make(3)}
    docs = {}
    for i in range(60):
        own = list(items[i % 16])
        for at in rng.sample(range(len(own)), [0, 1, 2, 3][i % 4] if len(own) > 9 else 0):
            own[at] = "edited"
        docs[i] = make(20) + own + make(20)
    docs |= {100: make(60), 101: common * 3, 102: []}
    cut = lambda own, n: {tuple(own[k:k + n]) for k in range(len(own) - n + 1)}
    sets = {i: cut(own, min(5, len(own))) for i, own in items.items()}
    weight = lambda shingles: sum(np.log1p(len(items) / max(1, sum(s in x for x in sets.values()))) for s in shingles)
    want = {(d, i) for d, own in docs.items() for i, x in items.items() for k in range(len(own) - len(x) + 1)
            if (w := cut(own[k:k + len(x)], min(5, len(x)))) & sets[i] and weight(w & sets[i]) >= 0.8 * weight(w | sets[i])}
    frames = [spark.createDataFrame([(i, " ".join(t).upper()) for i, t in own.items()], f"{key} long, text string") for key, own in (("doc_id", docs), ("item_id", items))]
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(*frames).collect()} == want and len(want) > 20
    left = {r.doc_id for r in contamination.drop_contaminated(*frames).collect()}
    assert left == set(docs) - {d for d, _ in want}
