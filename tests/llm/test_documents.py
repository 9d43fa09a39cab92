"""The document operators against plain Python, on made-up texts with odd rows."""

import os
import random
import textwrap
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from voucher.llm import decontaminate, licenses, lines, packing, repeats, repetition, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, n_words string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared lines, repeats within a text, nulls, blanks and one long text."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "stone river Über light año moth".split() for b in ("", "s", ",", ".", "ing", "X")]

    def make(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage, line = make(150), make(40), "A line of boilerplate that every archive page repeats."
    rows = [None, "", " \n\t", "one", "Two words", base, base, base.replace("moth", "wasp", 1), make(60) + "\n" + passage, passage + "\n" + make(30)]
    rows += [make(20) + f"\n  {line.upper() if i % 2 else line} \n\nEnd {i}" for i in range(7)]
    rows += [passage + " " + passage, "aaaa " * 60, "é" * 300, make(5000), "x" * 700, "tail " + "x" * 500]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(d, t, "own", "own") for d, t in texts], SCHEMA).repartition(3).cache()


def test_near_duplicates_match_every_pair_comparison(docs, texts):
    found = {r[0]: (f"{r[1] % 2**64:016x}", r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert found == plain.near_duplicates(texts)


def test_large_groups_of_fingerprints_lose_no_link(spark):
    rng = random.Random(1)
    values = list({rng.getrandbits(64) ^ 0 if i % 3 else sum(1 << b for b in rng.sample(range(64), 2)) for i in range(200)})
    nodes = [(v - 2**64 if v >> 63 else v, i) for i, v in enumerate(values)]
    fps = spark.createDataFrame(nodes, "fingerprint long, node long")
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    few = simhash.connected_components(simhash.link_fingerprints(fps, 3, group_limit=24))
    group = {i: i for i in range(len(values))}
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    linked = {i: g for i, g in group.items() if list(group.values()).count(g) > 1}
    assert {r[0]: r[1] for r in few.collect()} == linked


def test_contamination_matches_a_search_of_every_window(spark, docs, texts):
    long_text = texts[22][1] if len(texts[22][1] or "") > 2000 else texts[20][1]
    items = [(1, " ".join(long_text.split()[50:75])), (2, "two WORDS"), (3, None), (4, "..."), (None, "one"), (10, " ".join((texts[8][1]).split()[-20:]))]
    items.append(items[0])
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = plain.contamination(texts, items)
    for block in (200_000, 10):
        found = decontaminate.judge(decontaminate.find_benchmark(docs, bench, block_words=block)).collect()
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], len(r["items"]), sha256(",".join(r["items"]).encode()).hexdigest(), r["contaminated"]) for r in found}
        assert got == want


def test_shared_lines_match_plain_counts(docs, texts):
    found = lines.drop_shared_lines(docs).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], sha256(r["text"].encode()).hexdigest()) for r in found} == plain.shared_lines(texts)
    assert sum(r["n_dropped"] for r in found) == 6


def test_quality_measures_match_plain_windows(docs, texts):
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words longest_repeat".split()
    found = {r["doc_id"]: r for r in repetition.judge_texts(docs).collect()}
    assert {d: tuple(r[n] for n in names) for d, r in found.items()} == {d: plain.quality(t) for d, t in texts}
    assert not found[0]["kept"] and found[5]["kept"] and found[17]["base_failed"]


@pytest.mark.parametrize("length", [64, 400])
def test_repeats_match_a_count_of_every_string(docs, texts, length):
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.drop_repeats(docs, length).collect()}
    assert found == plain.repeats(texts, length)


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct = Tokenizer.from_file(path)
    for size in (64, 4096):
        pieces = packing.pack_documents(docs, path, size=size).collect()
        for d, text in texts:
            own = sorted((r for r in pieces if r["doc_id"] == d), key=lambda r: r["start"])
            ids = b"".join(bytes(r["ids"]) for r in own)
            want = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
            assert ids == b"".join(i.to_bytes(4, "little") for i in want) and own[0]["doc_tokens"] == len(want)
        by = {}
        for r in pieces:
            by.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
        for parts in by.values():
            assert sum(n for _, n in parts) <= size
            assert all(o == sum(n for _, n in sorted(parts)[:i]) for i, (o, _) in enumerate(sorted(parts)))


def test_cuts_have_least_cost():
    rng = random.Random(3)
    for _ in range(50):
        at = [0]
        while len(at) < 12:
            at.append(at[-1] + rng.randint(1, 9))
        cost, size = [0] + [rng.choice([0, 2, 5]) for _ in at[1:]], 10
        cuts = packing.choose_cuts(at, cost, size)
        best = {0: 0}
        for j in range(1, len(at)):
            best[j] = min(best[i] + size - at[j] + at[i] + cost[j] for i in range(j) if at[j] - at[i] <= size)
        total = sum(size - at[y] + at[x] + cost[y] for x, y in zip(cuts, cuts[1:], strict=False))
        assert total == min(b for j, b in best.items() if at[-1] - at[j] < size)


def test_shards_number_rows_without_gaps_and_grow_into_the_new_one(docs, texts):
    rows = sharding.shard_rows(docs, 16, buckets=4).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {d: plain.crc((t or "").encode()) for d, t in texts}
    for s in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = {"a": {"x": (0, 1.0), "y": (1, 1.0)}, "b": {"z": (2, 2.0)}}
    more = {"a": {"x": (0, 1.0), "y": (1, 3.0)}, "b": {"z": (2, 2.0)}}
    ids = spark.range(4000).select(sharding.place(F.col("id"), tree).alias("old"), sharding.place(F.col("id"), more).alias("new"))
    rows = ids.collect()
    assert 1800 < sum(r["old"] == 2 for r in rows) < 2200
    assert all(r["new"] != 2 for r in rows if r["old"] != 2)


def test_licences_by_sentences_in_order(spark):
    mit = [licenses.SENTENCES[s] for s in ("mit-grant", "mit-condition", "mit-warranty")]
    made = [
        (1, "Some words without an end\nReleased under the MIT License.\nMore"), (2, " ".join(mit).replace(" the ", "\nthe ")), (3, None), (4, ""),
        (5, " ".join([mit[1], mit[0]])), (6, "LICENSED under the apache license,  version 2.0. Licensed under CC BY-NC 4.0."),
    ]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert {d: r["licenses"] for d, r in found.items()} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert found[2]["license_rules"][0]["sentences"] == "<mit-grant><mit-condition><mit-warranty>"


def test_every_licence_rule_matches_its_notice_wrapped_or_not(spark):
    made, want = [], {}
    for name, *sentences in licenses.RULES:
        notice = " ".join(licenses.SENTENCES[s] for s in sentences)
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(notice, 60, break_on_hyphens=False))
        forms = [notice, wrapped, f"Made-up title\n\nCopyright (c) 2020 A. Nobody\n\n{notice}\n\nMore text", f"Copyright (c) 2020 A. Nobody\n{wrapped}\nMore text"]
        if len(notice) > 120:
            forms.append(f"Copyright (c) 2020 A. Nobody {notice} More text")
        for form in forms:
            want[len(made)] = ([name], ["".join(f"<{s}>" for s in sentences)])
            made.append((len(made), form))
    other = ["SPDX-License-Identifier: Zlib\nMIT", "SPDX-License-Identifier: MIT-0", "It was never released under the MIT License."]
    want |= {len(made) + i: ([], []) for i in range(len(other))}
    made += [(len(made) + i, text) for i, text in enumerate(other)]
    found = licenses.find_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["licenses"], [m["sentences"] for m in r["license_rules"]]) for r in found} == want


def test_licences_in_notices_as_files_hold_them(spark):
    notices = [
        ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", ["GPL-2.0-only"]), ("# SPDX-License-Identifier: Apache-2.0 OR MIT\n", ["Apache-2.0 OR MIT"]),
        ("// SPDX-License-Identifier: ISC", ["ISC"]), ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0-only"]),
        (" * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n"
         " * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.\n *\n", ["LGPL-2.1-or-later"]),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(i, n[0]) for i, n in enumerate(notices)], "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {i: n[1] for i, n in enumerate(notices)}


def test_toxicity_finds_held_out_texts_and_the_exact_neighbours(spark):
    import numpy as np

    rng = random.Random(2)
    calm, rude = [f"calm{i}" for i in range(200)], ["vile", "rotten", "nasty"]  # made up for the test
    rows = [(i, " ".join(rng.choices(calm, k=40) + (rng.choices(rude, k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(table, examples).collect()}
    assert all(scored[i]["predicted"] == toxic for i, _, toxic in rows[300:])
    assert scored[900]["predicted"] == scored[901]["predicted"] == 0
    at, weight = examples.vector(rows[320][1].encode())
    text = np.zeros(len(examples.terms))
    text[at] = weight
    cosines = np.bincount(examples.who, examples.weights * text[examples.at])
    assert np.allclose(examples.nearest(at, weight, 15)[0], np.sort(cosines[cosines > 0])[::-1][:15], atol=1e-5)


def test_toxicity_knows_insults_that_few_examples_hold(spark):
    rng = random.Random(4)
    calm, rude = [f"calm{i}" for i in range(200)], [f"rude{i}" for i in range(40)]  # made up for the test
    rows = [(i, " ".join(rng.choices(calm, k=40) + (rng.sample(rude, 2) if i % 2 else [])), i % 2) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    assert {w.encode() for w in calm + rude} == set(examples.terms)
    scored = toxicity.score_toxicity(table.where("doc_id >= 400"), examples).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bench = spark.createDataFrame([], "item_id long, text string")
    for made in (
        simhash.near_duplicates(none), lines.drop_shared_lines(none), repetition.judge_texts(none), repeats.drop_repeats(none), licenses.find_licenses(none),
        packing.pack_documents(none, path), sharding.shard_rows(none, 16), decontaminate.find_benchmark(none, bench),
        toxicity.score_toxicity(none, toxicity.learn_examples(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert made.count() == 0
    assert not decontaminate.judge(decontaminate.find_benchmark(docs, bench)).where("contaminated").count()
