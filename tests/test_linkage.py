"""Field records matched to specimens, on made-up records."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from voucher.functions import geo
from voucher.operators import linkage

SCHEMA = "specimen_id string, scientific_name string, began_ts timestamp, lat double, lon double"


def kilometres(a, b):
    """Great-circle distance by the haversine formula."""
    (p, x), (q, y) = ((math.radians(v) for v in point) for point in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_distances_and_cubes_across_the_antimeridian_and_at_the_poles(spark):
    rng = random.Random(2)
    pairs = [((10, 179.99), (10, -179.99)), ((90, 0), (90, 120)), ((-89.99, 10), (-89.99, -170)), ((0, 0), (0, 180))]
    pairs += [((a, b), (a + rng.uniform(-0.03, 0.03), b + rng.uniform(-0.03, 0.03))) for a, b in ((rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(200))]
    rows = spark.createDataFrame([(*map(float, a), *map(float, b)) for a, b in pairs], "a double, b double, c double, d double")
    one, two = geo.in_space(F.col("a"), F.col("b")), geo.in_space(F.col("c"), F.col("d"))
    found = rows.select(geo.distance_km(one, two), F.array_contains(geo.cubes_near(one, 20.0, 5.0), geo.cube(two, 20.0))).collect()
    for (a, b), (km, near) in zip(pairs, found, strict=True):
        assert km == pytest.approx(kilometres(a, b), abs=1e-3)
        assert near or kilometres(a, b) > 5


def test_records_find_their_specimens(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=7)) for _ in range(30)]
    start = datetime(1980, 1, 1)
    specimens = [
        (f"s{i}", f"{rng.choice(words)} {rng.choice(words)}", start + timedelta(days=rng.randrange(9000)), rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(600)
    ]
    specimens += [("edge", "Mus musculus", start, 10.0, 179.99), ("twin 1", "Mus rattus", start, 5.0, 5.0), ("twin 2", "Mus rattus", start, 5.0, 5.0)]
    specimens += [("none", None, None, None, None), ("no date", "Mus solus", None, 40.0, 40.0)]

    def seen(record):
        name, date, lat, lon = record[1:]
        if rng.random() < 0.5:
            i = rng.randrange(len(name))
            name = name[:i] + "z" + name[i + 1 :]
        if rng.random() < 0.5:
            date += timedelta(days=rng.randint(-3, 3))
        return name, date, lat + rng.uniform(-0.02, 0.02), lon

    field = {s[0]: seen(s) for s in specimens[:400]}
    field |= {"edge": ("Mus musculus", start, 10.0, -179.99), "twin": ("Mus rattus", start, 5.0, 5.0), "empty": (None, None, None, None), "no date": ("Mus solus", start, 40.0, 40.01)}
    field |= {f"stranger {i}": (s[1], s[2] + timedelta(days=900), -s[3], s[4]) for i, s in enumerate(specimens[400:500])}
    records = spark.createDataFrame([(k, *v) for k, v in field.items()], SCHEMA).withColumnRenamed("specimen_id", "record_id")
    known = spark.createDataFrame(specimens, SCHEMA)
    found = linkage.link_records(records, known, ["record_id"]).cache()
    links = {r["record_id"]: r["specimen_id"] for r in found.collect()}
    assert len(links) == found.count() and links["edge"] == "edge" and links["no date"] == "no date"
    assert not {"twin", "empty"} & set(links)
    right = sum(k == s for k, s in links.items())
    assert right >= 0.95 * len(links) and right >= 0.9 * 402
    truth = records.where("record_id in ('edge', 'no date') or record_id like 's_%'").select("record_id", F.col("record_id").alias("true_id"))
    quality = linkage.link_quality(found, truth, ["record_id"]).first()
    assert (quality["n_found"], quality["n_right"]) == (len(links), right) and quality["precision"] == right / len(links)


def test_no_records(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert linkage.link_records(none.withColumnRenamed("specimen_id", "record_id"), none, ["record_id"]).count() == 0
