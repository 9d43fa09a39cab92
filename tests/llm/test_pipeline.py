"""Stages of the corpus pipeline on made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from voucher.llm import decontaminate, lines, repeats, simhash

SCHEMA = "doc_id long, text string, n_chars long"


def test_benchmark_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(20))
    before, after = " ".join(f"é{i}," for i in range(500)), " ".join(f"b{i}" for i in range(500))
    spark.createDataFrame([(1, item), (2, "b7 b8")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{before} ({item.upper()}!) {after}\n{item}", 0), (2, f"{item} and a few more words", 0), (3, after, -1), (4, None, None)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    rest = f"{before} (!) {after}\n"
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept} == {1: (rest, len(rest)), 3: (after, -1), 4: (None, None)}


def test_passages_over_the_share_are_cut_whatever_their_length(spark):
    docs = spark.createDataFrame([(1, "Well: two words, then.", 0), (2, "two words " + "more " * 50, 0)], SCHEMA)
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(1, "two words")], "item_id long, text string"))
    cut = {r["doc_id"]: (r["text"], r["n_cut"]) for r in decontaminate.cut_passages(found).collect()}
    assert cut == {1: ("Well: , then.", 2), 2: ("two words " + "more " * 50, 0)}


def test_quality_lines_and_near_duplicates_with_odd_rows(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(400)]
    shared = "A made-up line of boilerplate that every one of these pages repeats."
    texts = [" ".join(rng.sample(words, 120)) for _ in range(8)]
    rows = [(i, f"{t}\n{shared}", -1) for i, t in enumerate(texts)]
    rows += [(20, rows[0][1], -1), (3, rows[3][1], -1), (4, rows[4][1].upper(), -1), (None, rows[5][1], -1), (None, rows[5][1], -1), (30, None, None), (31, "", 0), (32, "few words", 9)]
    docs = spark.createDataFrame(rows, SCHEMA)

    good = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert good.columns == docs.columns and Counter(r["doc_id"] for r in good.collect()) == Counter(r[0] for r in rows[:13])
    cut = corpus_pipeline.drop_shared_lines(spark, good, "")
    kept = {(r["doc_id"], r["text"]): r["n_chars"] for r in cut.collect()}
    assert cut.columns == docs.columns and kept[0, texts[0]] == len(texts[0]) and kept[20, rows[0][1]] == -1 and (None, rows[5][1]) in kept
    single = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert single.columns == docs.columns
    assert Counter(r["doc_id"] for r in single.collect()) == Counter([*range(8), None, None])
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_packing_takes_every_row(spark):
    docs = spark.createDataFrame([(1, "some words", 0), (1, "some words", 0), (None, "others", 0), (2, None, None)], SCHEMA)
    assert Counter(r["doc_id"] for r in corpus_pipeline.pack(spark, docs, "").where("start = 0").collect()) == Counter([1, 1, None, 2])


def test_columns_with_the_names_of_steps_inside_and_ids_of_text(spark):
    line = "A made-up line of boilerplate that every one of these pages repeats."
    rows = [(f"d{i}", f"{line}\nend {i}", "a", "b", "c", "d") for i in range(6)]
    docs = spark.createDataFrame(rows, "id string, text string, version string, gone string, node string, component string")
    kept = lines.drop_shared_lines(docs, id_col="id")
    assert {r["id"]: (r["n_dropped"], r["version"], r["gone"]) for r in kept.collect()} == {f"d{i}": (int(i < 5), "a", "b") for i in range(6)}
    groups = simhash.near_duplicates(docs, id_col="id", max_bits=64)
    assert {r["id"]: r["component_id"] for r in groups.collect()} == {f"d{i}": "d0" for i in range(6)}
    assert repeats.drop_repeats(docs, length=64, id_col="id").where("n_removed > 0").count() == 6
