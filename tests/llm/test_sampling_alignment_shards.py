"""Importance sampling, token alignment and sharding against plain versions on small, made-up documents."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farebox.llm import importance_sampling, numbering, shard_tree, token_alignment

SCHEMA = "doc_id long, text string, rank string, shard string, weight int, row int, _row int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "Of", "Ärger", "don't", "x", "A1", "ß", "w" * 70, *("".join(rng.choices("abcdeimnorst", k=rng.randrange(2, 9))) for _ in range(200))]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]
    odd = [None, "", " ", "...", "a", made[0], made[0], " ".join(rng.choices(words, k=4000)), "<|endoftext|> <s> <0x0A>", "a▁b c", "tab\tline\n\n  end ", "中文 　é\x00"]
    return dict(enumerate(made + odd, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "s", 1, 2, 3) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 500 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_sample_matches_a_full_sort(spark, docs, texts, percent):
    target = ["the x of A1", None, "ärger mit ß"]
    found = {i: _buckets(t) for i, t in texts.items()}
    source, wanted = Counter(b for _, bs in found.values() for b in bs), Counter(b for t in target for b in _buckets(t)[1])
    s, t = source.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    rows = {}
    for i, (n_words, buckets) in found.items():
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = [n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    order = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        rows[i][4] = rank
    got = importance_sampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent, buckets=500)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == rows


def test_a_bracket_that_misses_the_cutoff_is_widened(spark):
    """Almost all scores are equal, so the sketch's bracket holds one value; ranks still follow the keys."""
    scored = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3, F.lit(9)).otherwise(F.col("id") % 2).cast("long").alias("score"))
    got = importance_sampling.rank_highest(scored, F.lit(True), 25, accuracy=20)
    want = sorted(range(5000), key=lambda i: (-(9 if i < 3 else i % 2), i))[:1250]
    assert {r.doc_id: r["rank"] for r in got.where("rank is not null").collect()} == {i: n for n, i in enumerate(want, 1)}
    assert got.count() == 5000


def test_empty_tables_and_missing_keys(spark, docs, none):
    files = [f"{os.environ['TOKENIZER_DIR']}/{n}" for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    nobody = docs.limit(30).withColumn("doc_id", F.lit(None).cast("long"))
    assert importance_sampling.resample(none, none.select("text")).count() == 0
    assert importance_sampling.resample(nobody, none.select("text")).where("rank is null").count() == 30
    assert token_alignment.summarize_alignment(none, *files).count() == 0
    assert token_alignment.summarize_alignment(nobody, *files).count() == 30
    assert shard_tree.shard_rows(none, shard_tree.even_shards(1, 2, 2)).count() == 0
    assert sorted(r.slot for r in shard_tree.shard_rows(nobody, shard_tree.even_shards(1, 2, 2)).collect()) == list(range(30))


def test_groups_match_common_offsets(docs, texts):
    files = [f"{os.environ['TOKENIZER_DIR']}/{n}" for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    one, other = token_alignment._encoders(*files)
    tables = [[t.data[a:a + n].tobytes() for a, n in zip(t.starts, t.sizes)] for t in (one.table, other.table)]
    want, counts = {}, Counter()
    for i, text in texts.items():
        ids = (one.tokenizer.encode(" " + text, add_special_tokens=False).ids, other.model.encode(text)) if text else ([], [])
        if any(b"".join(table[x] for x in own) != f" {text}".encode() for table, own in zip(tables, ids)):
            ids = ([], [])
        ends = [dict(zip(np.cumsum([len(table[x]) for x in own]).tolist(), range(len(own)))) for table, own in zip(tables, ids)]
        last = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        want[i] = ids, last
        counts.update((ids[0][a], ids[1][b]) for a, b in last)
    assert want[next(i for i, t in texts.items() if t == "a▁b c")] == (([], []), [])
    got = {r.doc_id: ((r.a_ids, r.b_ids), list(zip(r.a_last, r.b_last))) for r in token_alignment.align_documents(docs, *files).collect()}
    assert got == want
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in token_alignment.summarize_alignment(docs, *files).collect():
        (a, b), last = want[r.doc_id]
        groups, at = [], (0, 0)
        for x, y in last:
            groups.append(",".join(map(str, a[at[0]:x + 1])) + "|" + ",".join(map(str, b[at[1]:y + 1])))
            at = x + 1, y + 1
        links = [(a[x], b[y]) for x, y in last]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(last), len(last))
        assert (r.n_best, r.count_sum) == (sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")


def test_matching_runs_find_all_equal_ends():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (sorted({*rng.sample(range(60), rng.randrange(50)), 60}) for _ in range(2))
        runs = token_alignment.matching_runs(a, b)
        assert [(i + k, j + k) for i, j, n in runs for k in range(n)] == [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]


def _drawn(key, shards):
    """The shard of a key by a walk down the tree; each branch's draw comes from the same hash as Spark's."""
    place = ()
    while len(place) < len(shards[0].path):
        branches = Counter()
        for s in shards:
            if s.path[:len(place)] == place:
                branches[s.path[:len(place) + 1]] += s.weight
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        draw = lambda p: -math.log(((xxhash.xxh64_intdigest("/".join(p).encode(), seed) >> 11) + 0.5) / 2**53) / branches[p]
        place = min((p for p in branches if branches[p]), key=draw)
    return [s.path for s in shards].index(place)


def test_shards_follow_the_tree_and_weights(spark):
    keys = spark.range(4000)
    shards = [shard_tree.Shard((r, k, s), w) for r, k, s, w in
              [("eu", "1", "a", 1.0), ("eu", "1", "b", 3.0), ("eu", "2", "a", 2.0), ("us", "1", "a", 2.0), ("us", "1", "b", 0.0)]]
    got = {r.id: r.shard for r in keys.select("id", shard_tree.draw_shard(F.col("id"), shards).alias("shard")).collect()}
    assert all(got[i] == _drawn(i, shards) for i in range(0, 4000, 7))
    share = Counter(got.values())
    assert share[4] == 0 and all(abs(share[i] / 4000 - w / 8) < 0.03 for i, w in enumerate([1, 3, 2, 2]))
    heavier = [*shards[:3], shard_tree.Shard(("us", "1", "a"), 4.0), shards[4]]
    moved = {(got[r.id], r.shard) for r in keys.select("id", shard_tree.draw_shard(F.col("id"), heavier).alias("shard")).collect() if got[r.id] != r.shard}
    assert moved and all(to == 3 for _, to in moved)
    with pytest.raises(ValueError):
        shard_tree.draw_shard(F.col("id"), [shards[0], shards[0]])


def test_a_further_shard_takes_rows_only_for_itself(spark):
    for added in range(3):
        before, after = (shard_tree.draw_shard(F.col("id"), shard_tree.even_shards(2, 2, 3, n)) for n in (added, added + 1))
        moved = spark.range(3000).where(before != after).groupBy(after.alias("to")).count().collect()
        assert [r.to for r in moved] == [12 + added] and 0.5 < moved[0]["count"] / (3000 / (13 + added)) < 1.6


def test_written_shards_hold_every_row_once(spark, docs, texts, tmp_path):
    repeated = docs.withColumn("slot", F.lit("x")).union(docs.withColumn("slot", F.lit("y")).where("doc_id < 50"))
    shard_tree.write_shards(repeated, str(tmp_path / "shards"), shard_tree.even_shards(2, 1, 2))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter([*texts.items(), *((i, t) for i, t in texts.items() if i < 50)])
    for shard in {r.shard for r in rows}:
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and [i for _, i in own] == sorted(i for _, i in own)


def test_equal_rows_are_numbered_over_several_tasks(spark):
    """A value that most rows share is split, and numbers still have no gap."""
    rows = spark.range(20_000, numPartitions=8).select(F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("v"))
    got = numbering.number_rows(rows, "n", [F.col("v")]).collect()
    assert [r.v for r in sorted(got, key=lambda r: r.n)] == sorted(r.v for r in got) and sorted(r.n for r in got) == list(range(20_000))
