"""Field trips and isolated specimens against plain Python."""

import os
import random
import re
from collections import defaultdict

import pytest

from tests import brute_force as bf
from tests.test_linkage import kilometres
from voucher.operators import fieldwork


def isolated(rows, km=1000):
    """{id: (nearest, count)} by comparing every pair of a species."""
    of = defaultdict(list)
    for sid, species, lat, lon in rows:
        if species is not None and species.strip(bf.WS) and lat is not None and lon is not None:
            of[species].append((sid, lat, lon))
    out = {}
    for members in of.values():
        for sid, lat, lon in members:
            others = [kilometres((lat, lon), (a, b)) for s, a, b in members if s != sid]
            if others and min(others) > km:
                out[sid] = (min(others), len(members))
    return out


def compared(df, rows):
    found = {r["specimen_id"]: (r["nearest_km"], r["n_located"]) for r in df.collect()}
    want = isolated(rows)
    assert set(found) == set(want)
    for sid, (km, n) in want.items():
        assert found[sid] == (pytest.approx(km, abs=0.01), n)
    return want


def test_isolated_specimens_around_the_globe(spark):
    rng = random.Random(5)
    rows = [(f"p{i}", "polar", 90.0 - i / 10, rng.uniform(-180, 180)) for i in range(3)] + [("south", "polar", -90.0, 0.0), ("line 1", "edge", 0.0, 179.9), ("line 2", "edge", 0.0, -179.9)]
    rows += [("only", "single", 1.0, 1.0), ("blank 1", " ", 1.0, 1.0), ("blank 2", " ", 60.0, 1.0), ("none", None, 1.0, 1.0), ("no place", "edge", None, 5.0), ("same 1", "same", 5.0, 5.0), ("same 2", "same", 5.0, 5.0)]
    for species, n in (("few", 12), ("some", 60), ("many", 400)):
        rows += [(f"{species} {i}", species, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)]
    rows += [(f"dense {i}", "dense", rng.uniform(0, 20), rng.uniform(0, 20)) for i in range(300)] + [(f"far {i}", "dense", rng.uniform(-60, 60), rng.uniform(-180, -60)) for i in range(9)]
    table = spark.createDataFrame([(s, s, *r) for s, *r in rows], "specimen_id string, guid string, species string, lat double, lon double")
    assert "south" in compared(fieldwork.isolated_specimens(table), rows)
    assert fieldwork.isolated_specimens(table.limit(0)).count() == 0


def test_no_specimen_gathers_the_places_of_its_species(spark, monkeypatch):
    """Two made-up places far apart: each is measured against the other without a list of all places."""
    def refuse(*_):
        raise AssertionError("gathers places in one row")

    monkeypatch.setattr(fieldwork.F, "collect_list", refuse)
    rows = [("a", None, "s", 0.0, 0.0), ("b", None, "s", 0.0, 90.0), ("c", None, "s", 0.1, 90.0)]
    records = spark.createDataFrame(rows, "specimen_id string, guid string, species string, lat double, lon double")
    found = fieldwork.isolated_specimens(records).collect()
    assert [(r.specimen_id, round(r.nearest_km), r.n_located) for r in found] == [("a", 10008, 3)]
