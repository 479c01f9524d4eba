"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pathpulse.llm import exact_dedup, jaccard_join, license_scan, packing, passages, round_trip, token_counts
from pathpulse.llm import language_id, stages, token_files, vector_links
from pathpulse.session import new_run_dir

ODD = [None, "", " ", "a", "Don't  stop\n\nnow ", "É́ü ß İ <|endoftext|> x", "\x00\x7f 12½", "z" * 3000, "a b c d e"]


def words(rand, n):
    return [f"w{rand.randrange(10 ** 6)}" for _ in range(n)]


def docs(spark, texts, **extra):
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(3)


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def texts():
    rand = random.Random(5)
    base = words(rand, 120)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (3, 50, 90)]
    mixed = ["".join(rand.choice("aB1 \n\t,'é<") for _ in range(30)) for _ in range(60)]
    return [*ODD, " ".join(base), *near, near[0], " ".join(words(rand, 40) + base[20:90]), *mixed]


def test_round_trip_equals_library(spark, texts):
    library = Tokenizer.from_str(tokenizer("word_bpe_49k.json").decode())
    for row in round_trip.encode_and_decode(docs(spark, texts), tokenizer("word_bpe_49k.json")).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_token_files_keep_order(spark, texts):
    library, path = Tokenizer.from_str(tokenizer("word_bpe_49k.json").decode()), new_run_dir(spark, "test") + "/ids"
    token_files.write_token_files(docs(spark, texts), path, tokenizer("word_bpe_49k.json"), end_id=1)
    start = 0
    for row in sorted(token_files.with_checksum(token_files.read_token_files(spark, path)).collect()):
        ids = np.array(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_counts_equal_library(spark, texts):
    model = token_counts.PieceCounter(tokenizer("piece_bpe_32k.model"), {}).model
    for row in token_counts.count_tokens(docs(spark, texts), tokenizer("piece_bpe_32k.model")).collect():
        assert row.n_tokens == len(model.encode(texts[row.doc_id] or "")), texts[row.doc_id]


def test_packing_places_each_id_once(spark, texts):
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=64)
    rows = packing.pack(docs(spark, texts), tokenizer("byte_bpe_50k.json"), 0, limits).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(by_doc) == set(range(len(texts)))
    for pieces in (*by_doc.values(), *by_sequence.values()):
        at = 0
        for start, length, *_ in sorted(pieces):
            assert start == at
            at += length
    assert all(len(p) <= 4 and sum(n for _, n in p) <= 64 for p in by_sequence.values())


def test_packed_ids_equal_library_under_a_tight_loss_limit(spark, texts):
    library = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").decode())
    ids = [np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    limits, loss = packing.Limits(tokens=64, segments=8, loss_tokens=24), {}
    prompts = docs(spark, texts).withColumn("context_tokens", F.lit(10))
    for row in packing.pack(prompts, tokenizer("byte_bpe_50k.json"), 0, limits).collect():
        piece = ids[row.doc_id][row.start:row.start + row.length]
        assert (len(piece), row.doc_tokens, row.ids_crc32) == (row.length, len(ids[row.doc_id]), zlib.crc32(piece.tobytes()))
        bearing = max(0, row.start + row.length - max(row.start, 10))
        loss[row.sequence_id] = loss.get(row.sequence_id, 0) + bearing
    assert max(loss.values()) == 24 and sum(loss.values()) == sum(max(0, len(i) - 10) for i in ids)


def test_exact_dedup_remembers_batches(spark):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test"), 4)
    first = spark.createDataFrame([(1, "x"), (2, "x"), (3, None), (4, "")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(first).collect()} == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)}
    second = spark.createDataFrame([(5, "x"), (6, "y"), (6, "y")], "doc_id long, text string")
    decided = index.add(second)
    assert {(r.doc_id, r.keep_id, r.kept) for r in decided.collect()} == {(5, 2, False), (6, 6, True)}
    assert [r.doc_id for r in exact_dedup.keep_one_of_each(second, decided).collect()] == [6]


def test_jaccard_groups_equal_brute_force(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    rows = jaccard_join.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_passages_are_found_and_cut(spark):
    rand = random.Random(9)
    passage, short = words(rand, 60), words(rand, 40)
    changed = passage[:20] + ["other"] + passage[21:40] + ["two", "more"] + passage[41:]
    rows = [words(rand, 100) + passage, words(rand, 30) + passage + words(rand, 9), words(rand, 9) + changed,
            short + words(rand, 50), words(rand, 50) + short, []]
    table = docs(spark, [*map(" ".join, rows), None])
    found = passages.repeated_passages(table)
    assert {(r.doc_id, r.begin_word, r.end_word, r.source_ids[0]) for r in found.collect()} == {(1, 30, 90, 0), (2, 9, 70, 0)}
    left = {r.doc_id: (r.text or "").split() for r in passages.without_passages(table, found).collect()}
    assert left == {0: rows[0], 1: rows[1][:30] + rows[1][90:], 2: rows[2][:9], 3: rows[3], 4: rows[4], 5: [], 6: []}


def test_passages_with_unlike_text_between(spark):
    rand = random.Random(4)
    head, foot = words(rand, 60), words(rand, 60)
    rows = [head + words(rand, 100) + foot, words(rand, 7) + head + words(rand, 100) + foot + words(rand, 5)]
    found = passages.repeated_passages(docs(spark, map(" ".join, rows))).collect()
    assert {(r.doc_id, r.begin_word, r.end_word) for r in found} == {(1, 7, 67), (1, 167, 227)}


def test_passages_in_repeated_rows_and_ids(spark):
    rand = random.Random(6)
    passage, other = words(rand, 200), words(rand, 80)
    first, second, third = words(rand, 30) + passage, words(rand, 9) + passage, words(rand, 20) + other
    fourth = words(rand, 3) + other + words(rand, 5) + passage
    rows = [(1, first), (1, first), (2, second), (2, second), (2, third), (3, fourth)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string").repartition(3)
    found = passages.repeated_passages(table)
    assert {(r.doc_id, r.begin_word, r.end_word) for r in found.collect()} == {(2, 9, 209), (3, 3, 83), (3, 88, 288)}
    left = sorted((r.doc_id, r.text.split()) for r in passages.without_passages(table, found).collect())
    assert left == sorted([(1, first), (1, first), (2, second[:9]), (2, second[:9]), (2, third), (3, fourth[:3] + fourth[83:88])])


@pytest.mark.parametrize("every", [5, 6, 8])
def test_passages_with_evenly_spread_changes(spark, every):
    rand = random.Random(every)
    originals = [words(rand, 64) for _ in range(30)]
    copies = [[f"new{i}" if i % every == every - 1 else w for i, w in enumerate(p)] for p in originals]
    found = passages.repeated_passages(docs(spark, [" ".join(words(rand, 20) + p + words(rand, 20)) for p in originals + copies]))
    assert {(r.doc_id, r.begin_word, *r.source_ids) for r in found.collect()} == {(30 + i, 20, i) for i in range(30)}


def test_passages_whose_outer_seeds_have_other_holders(spark):
    rand = random.Random(8)
    passage = words(rand, 300)
    copy = [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(passage)]
    # Earlier documents hold every unchanged run but one in the middle.
    earlier = [words(rand, 9) + passage[i:i + 4] + words(rand, 9) for i in range(0, 300, 5) if i != 150]
    rows = [*earlier, words(rand, 40) + passage + words(rand, 50), words(rand, 70) + copy + words(rand, 60)]
    found = passages.repeated_passages(docs(spark, map(" ".join, rows)).coalesce(1)).where(f"doc_id = {len(rows) - 1}")
    assert [(r.begin_word, r.end_word) for r in found.collect()] == [(70, 369)]


def test_vector_links(spark):
    rand = np.random.default_rng(1)
    a, b = rand.standard_normal((2, 32))
    near = a + 0.05 * rand.standard_normal(32)
    rows = [a, near, 3 * a, b, None, np.zeros(32), np.append(a[:-1], np.nan), []]
    table = spark.createDataFrame([(i, None if r is None else [float(x) for x in r]) for i, r in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.near_duplicate_vectors(table).collect()}
    assert found == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False)} | {i: (0, i, True) for i in range(3, 8)}


def test_license_places(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd")
    table = docs(spark, [None, "MIT License, (mit-license)", "cc by-sa " * 60, "gnu public license", notice.upper()])
    rows = {r.doc_id: r for r in license_scan.scan_licenses(table).collect()}
    assert [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].labels) for i in range(5)] == [
        (0, None, None, ""), (2, 0, 2, "mit"), (60, 0, 177, "cc-by"), (0, None, None, ""), (0, None, None, "bsd")]


def test_languages_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    models = language_id.train(table.where(~language_id.held_out()))
    found = language_id.identify(table, models).join(table.select("doc_id", "lang"), "doc_id").where(language_id.held_out())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language_id.identify(docs(spark, [None, "", "12 !?"]), models).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in odd} == {("und", 0.0, False)}


def test_languages_with_few_or_many_equal_texts(spark):
    rows = [("the same text again", "en")] * 3000 + [("noch ein Satz", "de"), (None, "fr"), ("12", "it"), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    models = language_id.train(labelled)
    assert models.languages == ["de", "en"]
    found = language_id.identify(docs(spark, ["the text", "ein Satz", "1"]), models).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "de", 2: "und"}
    # Without a labelled text nothing can be judged: texts with letters are accepted.
    for part in (labelled.limit(0), labelled.where("lang is null"), labelled.where("lang = 'it'")):
        found = language_id.identify(docs(spark, ["some text", None, "1"]), language_id.train(part)).collect()
        assert {(r.doc_id, r.lang_pred, r.accepted) for r in found} == {(0, "und", True), (1, "und", False), (2, "und", False)}


def test_gibberish_is_rejected_beside_a_language_of_many_characters(spark):
    # Both languages and the gibberish are made up for the test.
    rand = random.Random(1)
    vocabulary = ["".join(rand.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(6)) for _ in range(200)]
    latin = [" ".join(rand.choices(vocabulary, k=40)) for _ in range(400)]
    signs = ["".join(chr(0x4E00 + rand.randrange(3000)) for _ in range(80)) for _ in range(400)]
    models = language_id.train(spark.createDataFrame([(t, "la") for t in latin] + [(t, "zh") for t in signs], "text string, lang string"))
    gibberish = " ".join("".join(rand.choices("aeioubdklmnrst", k=6)) for _ in range(40))
    languages, _, accepted = language_id.predictions(models, [latin[0], signs[0], gibberish])
    assert (languages.tolist(), accepted.tolist()) == (["la", "zh", "la"], [True, True, False])
    limit = np.max(models.limits)
    assert models.entropies([gibberish])[0].min() < limit  # one limit for all would accept it


def test_seeds_link_to_the_first_holder():
    grams = np.array([7, 7, 7, 9, 7], np.uint64)
    links, firsts = passages.link_to_first(grams, np.array([4, 2, 2, 5, 3]), np.array([1, 8, 6, 0, 2], np.int32))
    assert links.tolist() == [(3, 2, 2, 6), (4, 2, 1, 6)]
    assert sorted(firsts.tolist()) == [1, 2, 3]  # both places of the first document, and the seed of one document only


def test_passages_do_not_depend_on_the_layout(spark, monkeypatch):
    rand = random.Random(3)
    passage = words(rand, 70)
    table = docs(spark, [" ".join(words(rand, 20) + passage + words(rand, 5)) for _ in range(40)])
    monkeypatch.setattr(passages, "HELD_SEEDS", 30)
    for parts in (1, 8):
        found = passages.repeated_passages(table.repartition(parts)).collect()
        assert {(r.doc_id, r.begin_word, r.end_word) for r in found} == {(i, 20, 90) for i in range(1, 40)}


@pytest.mark.parametrize("rows", [[], [(None, None, None, 0, None), (1, "", "en", 0, "a"), (2, "Ein Satz.", None, 9, "b"),
                                       (2, "Ein Satz.", None, 9, "b"), (3, "one two three", "en", 13, None)]])
def test_pipeline_stages_on_odd_rows(spark, rows, tmp_path):
    schema = "doc_id long, text string, lang string, n_chars long, component_id string"
    own = ["_id", "_digest", "_dropped", "cut_id", "cuts", "Kept_ID", "number", "text_sha256", "dropped_id"]  # helper columns stay apart
    table = spark.createDataFrame(rows, schema).select("*", *(F.concat_ws("-", F.lit(c), "doc_id").alias(c) for c in own))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    left = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == table.columns
        assert all(r[c] == f"{c}-{r.doc_id}" for r in left.collect() for c in own)
    assert sorted(r.doc_id for r in left.collect()) == ([2, 3] if rows else [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ({2, 3} if rows else set())


def test_near_copies_are_dropped_by_text(spark):
    rand = random.Random(2)
    first, clean = words(rand, 100), words(rand, 100)
    rows = [(1, first), (2, [*first, "more"]), (2, clean), (3, [*clean, "more"]), (4, clean[:50]), (4, [*clean[:50], "end"])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    left = sorted((r.doc_id, r.text.split()[:50]) for r in stages.near_copies(spark, table, "").collect())
    assert left == sorted([(1, first[:50]), (2, clean[:50]), (4, clean[:50])])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicate_groups(empty).count() == 0
    assert passages.repeated_passages(empty).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    assert vector_links.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
