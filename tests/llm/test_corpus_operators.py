"""Corpus operators against plain versions on small, made-up documents with odd rows."""

import collections
import gzip
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import (contamination, main_text, near_dedup, packing, quality_ranker, quality_rules, repeated_passages, text_scores, token_files,
                         tokenizing, web_archive)
from farebox.llm.words import text_blocks

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string, word string, task int, features int"


def _texts():
    rng = random.Random(3)
    words = ["the", "of", "and", "Ärger", "don't", "x", *("".join(rng.choices("abcdeimnorst", k=rng.randrange(2, 9))) for _ in range(300))]
    make = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = make(120), make(40)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 5)]
    return [make(rng.randrange(1, 90)) for _ in range(30)] + [base, base, base.upper(), *near, make(30) + "\n" + passage + "\t" + make(30), passage + "  " + make(9),
            passage + " " + passage, "a b c " * 60, "### *** " * 40, "one\none\n\n \none", "", None, " \n", "é" * 700, make(3000), "<|endoftext|> a   b"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "k", "w", 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = {i: _shingles(t, 4) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = near_dedup.group_near_duplicates(docs, near_dedup.Similarity(shingle_words=4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), find(i), find(i) == i) for i in texts}
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.group_near_duplicates(none).count() == 0


def test_repeated_passages_match_a_scan(docs, texts, none):
    seen, want = set(), {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest())
    found = repeated_passages.summarize_removals(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert all(hashlib.sha256(b" ".join(t.encode().split())).hexdigest() == want[i][2] for i, t in left.items() if t is not None)
    assert set(texts) - set(left) == {i for i, (n, r, _) in want.items() if n and n == r}
    assert repeated_passages.summarize_removals(none).count() == 0


def test_windows_around_a_common_line_spread_over_buckets(spark, monkeypatch):
    """Documents that share a line shorter than a window, and some that share a whole passage around it."""
    rng = random.Random(4)
    make = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    line = " ".join(f"line{i}" for i in range(17))
    passage = f"{make(6)} {line} {make(6)}"
    texts = {i: f"{make(5)} {passage if i % 50 == 7 else f'{make(6)} {line} {make(6)}'} {make(5)}" for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeated_passages, "FREQUENT_WINDOWS", 200)
    sizes = collections.Counter()
    for r in repeated_passages._packed_windows(docs, 20, "doc_id", "text").collect():
        sizes[r.bucket] += len(r.docs) if r.windows is None else sum(r.windows)
    assert max(sizes.values()) < 0.4 * sum(sizes.values())
    removed = {r.doc_id: r.n_removed for r in repeated_passages.summarize_removals(docs).collect()}
    assert removed == {i: 29 if i % 50 == 7 and i != 7 else 0 for i in texts}


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_ids_are_those_of_whole_texts(texts, name):
    rng = random.Random(5)
    marks = [*"ab cdE's.,!\n\t  é Ö×ß0129<|>ñ", " ", "　", "é", "<|endoftext|>", "don't", "中", "Σ", "…", "\x1c"]
    odd = ["".join(rng.choices(marks, k=rng.randrange(50))) for _ in range(800)] + list(texts.values())
    encoder = tokenizing.TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    for block in text_blocks(pa.array(odd), block_bytes=20_000):
        ids, lengths = encoder.encode(block, 2)
        for own, text in zip(np.split(ids, np.cumsum(lengths)[:-1]), odd[block.first:block.first + len(block)]):
            assert own.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def _ids(texts, name):
    encoder = tokenizing.text_encoder(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    return {i: np.array(encoder._encode(t or "") + [2], "<u4") for i, t in texts.items()}


def test_token_files_give_the_ids_back(spark, docs, texts, none, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_token_files(docs, str(tmp_path / "files"), path, 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for i, own in sorted(_ids(texts, "word_bpe_49k").items()):
        assert found[i] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    token_files.write_token_files(none, str(tmp_path / "none"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    wide = np.array([0, 300, 70_000, 5, 5, 5], np.uint32)
    assert (token_files.unpack_ids(*token_files.pack_ids(wide), len(wide)) == wide).all()


def test_packing_fills_sequences_with_all_pieces(docs, texts, none):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = packing.pack_documents(docs, path, 2, 64).collect()
    ids = _ids(texts, "byte_bpe_50k")
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    for i, own in ids.items():
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(own) // 64))) and sum(r.length for r in pieces) == len(own) and all(r.length == 64 for r in pieces[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and own[-1].offset + own[-1].length <= 64
    assert len(by_sequence) <= math.ceil(sum(map(len, ids.values())) / 64) + 2
    assert packing.pack_documents(none, path, 2).count() == 0


def test_benchmark_items_are_found(spark, docs, texts, none):
    clean = " ".join(f"item{i}" for i in range(30))
    leaked = spark.createDataFrame([(900, f"Before it. {clean.upper()} and after", None, "k", "w", 1, 2), (901, clean.replace("item29", "other"), None, "k", "w", 1, 2),
                                    (902, " ".join(clean.split()[:12]), None, "k", "w", 1, 2)], SCHEMA)
    items = spark.createDataFrame([(1, clean), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    found = contamination.find_contamination(docs.union(leaked), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(900, 1, 2), (901, 1, 0)}
    assert {r.doc_id for r in contamination.drop_contaminated(docs.union(leaked), items).collect()} == {*texts, 902}
    assert contamination.find_contamination(none, items).count() == 0


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """An archive of 301 made-up pages, and the bytes of its files."""
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "Ä\r\nx" * 40 * i if i % 5 else None) for i in range(300)] + [(7, None, "again")], "page_id long, url string, html string")
    folder = tmp_path_factory.mktemp("archive") / "whole"
    web_archive.write_archive(web_archive.page_records(pages, 100), str(folder))
    return folder, {p.relative_to(folder): p.read_bytes() for p in folder.glob("file=*/part-*")}


def _spans(data):
    """Where the records of a file lie, by their stated lengths; checks the mandatory fields."""
    at, spans = 0, []
    while at < len(data):
        head = data[at:data.index(b"\r\n\r\n", at)].decode()
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        assert head.startswith("WARC/1.1\r\n") and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        end = at + len(head.encode()) + 4 + int(fields["Content-Length"]) + 4
        assert data[end - 4:end] == b"\r\n\r\n"
        spans.append((at, end))
        at = end
    return spans


def test_archive_files_hold_whole_records(spark, archive):
    folder, files = archive
    want = {(int(str(name).split("=")[1].split("/")[0]), *span) for name, data in files.items() for span in _spans(data)}
    assert len(want) == 301 and len(files) == 4
    assert {(r.file, r.start, r.end) for r in web_archive.read_fixity(spark, str(folder)).collect()} == want


def test_archive_audit_finds_the_damage(spark, archive, tmp_path):
    """Made-up damage: a changed byte, a record cut out and a cut file end, each in a file of its own."""
    folder, files = archive
    assert web_archive.audit_replica(spark, str(folder), str(folder)).count() == 0
    want, replica = set(), tmp_path / "replica"
    for (name, data), fault in zip(sorted(files.items()), ("changed", "missing", "cut", None)):
        number, spans = int(str(name).split("=")[1].split("/")[0]), _spans(data)
        start, end = spans[len(spans) // 2]
        if fault == "changed":
            data = data[:end - 5] + b"\xff" + data[end - 4:]
        elif fault == "missing":
            data = data[:start] + data[end:]
        elif fault == "cut":
            (start, end), data, fault = spans[-1], data[:-3], "changed"
        want |= {(number, start, end, fault)} if fault else set()
        (replica / name).parent.mkdir(parents=True)
        (replica / name).write_bytes(data)
    assert {tuple(r) for r in web_archive.audit_replica(spark, str(folder), str(replica)).collect()} == want
    assert sorted(r.fault for r in web_archive.audit_replica(spark, str(replica), str(folder)).collect()) == ["changed", "changed", "extra"]


def test_audit_of_compressed_files(spark, archive, tmp_path):
    """Made-up damage to packed files: a changed record, and a file cut in the middle."""
    folder, files = archive
    want, packed, replica = set(), tmp_path / "packed", tmp_path / "replica"
    for (name, data), fault in zip(sorted(files.items()), ("changed", "cut", None, None)):
        number, spans = int(str(name).split("=")[1].split("/")[0]), _spans(data)
        for root in (packed, replica):
            (root / name).parent.mkdir(parents=True)
        (packed / f"{name}.gz").write_bytes(gzip.compress(data))
        if fault == "changed":
            start, end = spans[3]
            data = data[:end - 5] + b"?" + data[end - 4:]
            want.add((number, start, end, fault))
        stored = gzip.compress(data)
        (replica / f"{name}.gz").write_bytes(stored[:len(stored) // 2] if fault == "cut" else stored)
        if fault == "cut":
            cut_file, cut_spans = number, spans
    assert web_archive.audit_replica(spark, str(folder), str(packed)).count() == 0
    found = {tuple(r) for r in web_archive.audit_replica(spark, str(packed), str(replica)).collect()}
    lost = {r for r in found if r[0] == cut_file}
    assert found - lost == want
    assert lost and (cut_file, *cut_spans[-1], "missing") in lost and (cut_file, *cut_spans[0], "missing") not in lost


def test_compressed_archive_is_smaller(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "<p>made up</p>" * 500) for i in range(50)], "page_id long, url string, html string")
    records = web_archive.page_records(pages, captured=F.lit("2021-01-01 00:00:00").cast("timestamp"))
    size = {}
    for kind in ("none", "gzip"):
        web_archive.write_archive(records, str(tmp_path / kind), kind)
        size[kind] = sum(p.stat().st_size for p in (tmp_path / kind).glob("file=*/part-*"))
    assert size["gzip"] * 5 < size["none"]
    assert web_archive.audit_replica(spark, str(tmp_path / "none"), str(tmp_path / "gzip")).count() == 0


def test_empty_archives_are_equal(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archive(web_archive.page_records(pages), str(tmp_path / "none"))
    assert web_archive.audit_replica(spark, str(tmp_path / "none"), str(tmp_path / "none")).count() == 0


def test_quality_counts_match_a_scan(docs, texts, none):
    for r in quality_rules.judge_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns and quality_rules.judge_documents(none).count() == 0


def test_short_texts_of_symbols_or_echoes_go(spark):
    """Made-up texts of 40 words: clean ones, one with bars between its words, and one that says each word several times."""
    rng = random.Random(6)
    words = ["the", "of", "and", "to", "in", *("".join(rng.choices("abcdeimnorst", k=rng.randrange(3, 9))) for _ in range(200))]
    texts = {i: " ".join(rng.choices(words, k=40)) for i in range(60)}
    texts[100] = " | ".join(rng.choices(words, k=20))
    texts[101] = " ".join(w for w in rng.sample(words, 10) for _ in range(4))
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == set(range(60))


def test_distance_of_histograms():
    assert quality_rules.js_distance(np.array([[2, 0], [1, 1], [0, 0]]), np.array([[0, 1], [0.5, 0.5], [1, 0]])).tolist() == [1, 0, 0]


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quality_scores_rank_held_out_documents(spark, sf01, none):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality_ranker.run_document_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert quality_ranker.score_documents(none, labels, F.lit(True)).count() == 0


def test_text_scores_match_word_counts(docs, texts, none):
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in texts.items()}
    counts = collections.Counter(w for i, own in tokens.items() if i % 2 for w in own)
    total = sum(counts.values())
    for r in text_scores.score_texts(docs, F.col("doc_id") % 2 == 1).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total) and r.score < 0
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    assert text_scores.score_texts(none, F.lit(True)).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body><header>Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies for the good of all
    and it is as it was</div><article><h1>A title &amp; more</h1><p>The first of the paragraphs is long and it has what the rules want.<br>Next <b>line</b>
    <p>Short.</p><script>var x = "</p>";</script><form>Your name</form><p>a &lt; b</p></article><aside>Related</aside><div id="comments"><p>I like it</p></div></body></html>"""
    rows = spark.createDataFrame([(1, page, "clash"), (2, None, ""), (3, "", ""), (4, "plain words", "")], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_pages(rows).collect()}
    want = "A title & more\nThe first of the paragraphs is long and it has what the rules want. Next line\nShort.\na < b"
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("plain words", 11)}


_PROSE = "<p>The first of the paragraphs is long and it has what the rules want.</p><p>Short.</p>"
_PROSE_TEXT = "The first of the paragraphs is long and it has what the rules want.\nShort."


@pytest.mark.parametrize("page", [
    f"<body><div class='has-sidebar'><div>{_PROSE}</div><div class='sidebar'><p>Of all the things that we have, this is the one for you</p></div></div></body>",
    f"<body><div class='has-sidebar'>{_PROSE}</div></body>",
    f"<body><form action='/'>{_PROSE}</form></body>",
    f"<html><head><title>The title</title><meta charset='utf-8'><body>{_PROSE}</body></html>",
    f"<body><div>{_PROSE}</div><div>{' '.join(f'Brand{i} sale' for i in range(12))}</div></body>",
])
def test_main_text_without_telling_tags(page):
    assert main_text.extract_main_text(page) == _PROSE_TEXT


@pytest.mark.parametrize("page", [
    f"<body><p title=it's>{_PROSE[3:]}<div>It's what they have and we want</div></body>",  # a quote inside a bare value opens nothing
    f"<body>{_PROSE}<div><a href='/x'><h3>Of all the things that we have, this is the one</h3></a></div></body>",
    f"<body><article>{_PROSE}</article><article class='comment'><p>I like it and it is what we have all been waiting for</p></article></body>",
])
def test_main_text_of_odd_markup(page):
    assert _PROSE_TEXT in main_text.extract_main_text(page) and "things that" not in main_text.extract_main_text(page)
    assert "waiting" not in main_text.extract_main_text(page)


@pytest.mark.parametrize("part", ["<p title='", "<div>", "<a ", "<!", "<p>Short.</p>", "</b></i>", "<script", '<b x="', "<ul><li>"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text.extract_main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8


def test_main_text_in_other_languages():
    page = "<p>" + " ".join(f"slovo{i}" for i in range(40)) + "</p>"
    assert main_text.extract_main_text(page) == page[3:-4]


def test_near_duplicates_in_crowded_tables(spark):
    """Many documents share half of their words, so they crowd the same table keys; some late ones are links of each other only."""
    rng = random.Random(8)
    common = " ".join(f"common{i}" for i in range(60))
    own = {i: f"{common} " + " ".join(f"own{i}x{k}" for k in range(24)) for i in range(150)}
    own |= {1000 + i: own[i] + f" tail{i}" for i in rng.sample(range(150), 40)}
    docs = spark.createDataFrame(list(own.items()), "doc_id long, text string").repartition(4)
    how = near_dedup.Similarity(shingle_words=4, paired=5, leaders=30)
    found = near_dedup.group_near_duplicates(docs, how).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i in own}
