"""Find the catalogue specimen that a field record describes, by name, date and place.

Probabilistic record linkage: pairs of records that share a small region,
period or part of the name are compared field by field, and how much each
degree of agreement tells is learnt from the pairs themselves by expectation
maximisation.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.geo import cube, cubes_near, distance_km, in_space
from voucher.session import work_root

EVIDENCE = ("scientific_name", "began_ts", "lat", "lon")
MAX_DAYS, MAX_KM = 3, 5.0
PERIOD_DAYS, REGION_KM = 14, 20.0
FIELDS = ("name", "date", "place")
# Degrees of agreement: 0 unknown on one side, 1 equal, 2 slightly different, 3 different.
LEVELS = 4
FIRST_GUESS = {"match": (0.6, 0.35, 0.05), "other": (0.1, 0.1, 0.8)}


def distinct_evidence(records: DataFrame, keys: list[str]) -> DataFrame:
    """Records with the same name, date and point as one row: nothing tells them apart.

    ``n`` counts them and ``first`` has the ``keys`` of one.
    """
    first = F.min(F.struct(*keys)).alias("first")
    groups = records.groupBy(*EVIDENCE).agg(F.count(F.lit(1)).alias("n"), first)
    return groups.withColumn("point", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), in_space(F.col("lat"), F.col("lon"))))


def day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 86_400_000_000)


def _keys(regions: Column, periods: Column, described: bool) -> Column:
    """What records must share to be compared, as texts.

    Place and period where both are known; else one of them and a word of the
    name.  A field record with all three also meets specimens that lack the
    place or the date.
    """
    place, date, name = F.col("point").isNotNull(), F.col("began_ts").isNotNull(), F.col("scientific_name").isNotNull()
    words = F.array_distinct(F.split(F.lower("scientific_name"), r"\s+"))

    def pairs(kind: str, a: Column, b: Column) -> Column:
        return F.flatten(F.transform(a, lambda x: F.transform(b, lambda y: F.concat_ws("|", F.lit(kind), x.cast("string"), y.cast("string")))))

    regions = F.transform(regions, lambda c: F.array_join(c.cast("array<string>"), ","))
    chosen = [(place & date, pairs("place and date", regions, periods))]
    for kind, known, other, where in (("place", place, date, regions), ("date", date, place, periods)):
        # Specimens file themselves under both kinds; field records look under one.
        with_other, without = pairs(f"{kind}, any", where, words), pairs(f"{kind} only", where, words)
        if described:
            chosen += [(known & name, with_other), (known & name & ~other, without)]
        else:
            chosen += [(known & name & ~other, with_other), (known & name & other, without)]
    return F.flatten(F.array(*[F.when(use, keys).otherwise(F.array().cast("array<string>")) for use, keys in chosen]))


def candidate_pairs(field: DataFrame, specimens: DataFrame) -> DataFrame:
    """Pairs (f, s) of distinct evidence that could describe the same specimen."""
    period = F.array(F.floor(day(F.col("began_ts")) / PERIOD_DAYS))
    filed = specimens.select(F.struct("*").alias("s"), F.explode(_keys(F.array(cube(F.col("point"), REGION_KM)), period, True)).alias("key"))
    around = F.sequence(F.floor((day(F.col("began_ts")) - MAX_DAYS) / PERIOD_DAYS), F.floor((day(F.col("began_ts")) + MAX_DAYS) / PERIOD_DAYS))
    asked = field.select(F.struct("*").alias("f"), F.explode(_keys(cubes_near(F.col("point"), REGION_KM, MAX_KM), around, False)).alias("key"))
    return asked.join(filed, "key").drop("key")


def agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the degree of agreement of name, date and place; those that clearly differ in date or place leave."""
    edits = F.levenshtein(F.lower("f.scientific_name"), F.lower("s.scientific_name"))
    apart = F.abs(F.unix_micros("f.began_ts") - F.unix_micros("s.began_ts")) / 86_400_000_000
    km = distance_km(F.col("f.point"), F.col("s.point"))

    def level(difference: Column, equal: float, near: float) -> Column:
        return F.when(difference.isNull(), 0).when(difference <= equal, 1).when(difference <= near, 2).otherwise(3)

    # A hair more than the limits, for rounding.
    levels = pairs.select("*", level(edits, 0, 1).alias("name"), level(apart, 0, MAX_DAYS + 0.001).alias("date"), level(km, 0.001, MAX_KM + 0.01).alias("place"))
    return levels.where("date < 3 and place < 3")


def learn_weights(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """For each pattern of agreement, the odds that a pair with it is a match.

    ``patterns`` counts pairs by the levels of the fields.  Matches and other
    pairs each have their own chance of every level, independent between
    fields; unknown fields tell nothing.
    """
    keys = list(product(range(LEVELS), repeat=len(FIELDS)))
    n = np.array([patterns.get(k, 0) for k in keys], float)
    levels = np.array(keys)
    chances = [np.tile([1.0, *FIRST_GUESS[kind]], (len(FIELDS), 1)) for kind in ("match", "other")]
    share = 0.5
    fields = np.arange(len(FIELDS))
    for _ in range(rounds):
        likely = [c[fields, levels].prod(axis=1) for c in chances]
        match = share * likely[0] / (share * likely[0] + (1 - share) * likely[1])
        # One pair of each kind is added to every count, so that no chance is nil.
        share = (n @ match + 1) / (n.sum() + 2)
        for c, weight in zip(chances, (n * match, n * (1 - match)), strict=True):
            for f in fields:
                seen = np.bincount(levels[:, f], weight, minlength=LEVELS)[1:] + 1
                c[f, 1:] = seen / seen.sum()
    likely = [c[fields, levels].prod(axis=1) for c in chances]
    return dict(zip(keys, (share * likely[0] / ((1 - share) * likely[1])).tolist(), strict=True))


def link_records(field: DataFrame, specimens: DataFrame, keys: list[str], least: float = 0.8) -> DataFrame:
    """Rows (keys..., specimen_id, probability): each field record's likeliest specimen, if likely enough.

    ``field`` has ``keys`` and the evidence (scientific_name, began_ts, lat,
    lon), ``specimens`` specimen_id and the same evidence.  Dates may differ by
    three days and points by five km; nulls tell nothing.  A record's chances
    are shared among all specimens it may describe, so specimens that look
    alike leave it unmatched; so does a record with less than two of name,
    date and place.
    """
    work_root(field.sparkSession)
    asked, known = distinct_evidence(field, keys), distinct_evidence(specimens, ["specimen_id"])
    pairs = agreement(candidate_pairs(asked, known)).select(
        F.struct(*[f"f.{c}" for c in EVIDENCE]).alias("evidence"), F.col("s.first.specimen_id").alias("specimen_id"), F.col("s.n").alias("n"), *FIELDS
    ).dropDuplicates(["evidence", "specimen_id"]).checkpoint()
    counted = pairs.groupBy(*FIELDS).count().collect()  # at most one row for each pattern
    odds = learn_weights({tuple(r[f] for f in FIELDS): r["count"] for r in counted})
    table = F.create_map(*[F.lit(x) for levels, o in odds.items() for x in ("".join(map(str, levels)), o)])
    weighed = pairs.withColumn("odds", table[F.concat(*FIELDS)])
    best = weighed.groupBy("evidence").agg(F.sum(F.col("odds") * F.col("n")).alias("all"), F.max(F.struct("odds", "specimen_id")).alias("best"))
    chance = F.col("best.odds") / (1 + F.col("all"))
    sure = best.select("evidence", F.col("best.specimen_id").alias("specimen_id"), chance.alias("probability")).where(F.col("probability") >= least)
    same = [field[c].eqNullSafe(sure["evidence"][c]) for c in EVIDENCE]
    return field.join(sure, same).select(*keys, "specimen_id", "probability")


def link_quality(found: DataFrame, truth: DataFrame, keys: list[str]) -> DataFrame:
    """One row (n_found, n_right, n_known, precision, recall) for links against the known ones (keys..., true_id)."""
    both = truth.join(found, keys, "full")
    right = F.count_if(F.col("specimen_id") == F.col("true_id"))
    counts = both.agg(F.count("specimen_id").alias("n_found"), right.alias("n_right"), F.count("true_id").alias("n_known"))
    return counts.select("*", F.try_divide("n_right", "n_found").alias("precision"), F.try_divide("n_right", "n_known").alias("recall"))
