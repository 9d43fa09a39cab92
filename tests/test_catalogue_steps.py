"""Load steps on small made-up rows: rejects, upsert order, decode paths, searches."""

import json

from pyspark.sql import functions as F

from voucher.operators import results, search
from voucher.operators.load import build_catalogue, prepare_lines
from voucher.sources.tables import CELL_COLUMNS

BASE = {
    "collection_object_id": "101", "guid": "MUS:Mamm:101", "guid_prefix": "MUS:Mamm",
    "scientific_name": "Sorex cinereus cinereus", "species": "Sorex cinereus", "dec_lat": "35.10",
    "dec_long": "-106.60", "began_date": "1998-07-04", "spec_locality": "2 km N of the ford",
    "relatedcatalogeditems": "Host of MUS:Para:7",
    "attributedetail": json.dumps([{"attribute_type": "sex", "attribute_value": "female"},
                                   {"attribute_type": "age", "attribute_value": "adult"}]),
    "partdetail": json.dumps([{"partID": "P1", "part_name": "liver",
                               "part_attributes": [{"attribute_type": "preservation", "attribute_value": "frozen"}]}]),
}


SCHEMA = "export_file string, line_no bigint, " + ", ".join(f"{c} string" for c in CELL_COLUMNS) + ", trailing_cells string"


def _lines(spark, rows):
    full = []
    for i, (file, changes) in enumerate(rows):
        row = dict(BASE, **changes)
        full.append((file, i + 1, *[row.get(c) for c in CELL_COLUMNS], row.get("trailing_cells")))
    files = spark.createDataFrame(
        [("a.csv", "2024-01-01 00:00:00"), ("b.csv", "2024-02-01 00:00:00")], "export_file string, exported_at string"
    ).select("export_file", F.to_timestamp("exported_at").alias("exported_at"))
    return spark.createDataFrame(full, SCHEMA), files


def test_reject_reasons(spark):
    # made-up export lines, each breaking one rule
    lines, _ = _lines(spark, [
        ("a.csv", {"trailing_cells": "x"}),
        ("a.csv", {"collection_object_id": ""}),
        ("a.csv", {"dec_lat": "91"}),
        ("a.csv", {"dec_lat": "nan"}),
        ("a.csv", {"began_date": "1998-02-30"}),
        ("a.csv", {"attributedetail": "[1,2]"}),
        ("a.csv", {"attributedetail": "[{broken]"}),
        ("a.csv", {"guid": '{"a": 1}'}),
        ("a.csv", {"dec_long": ""}),
        ("a.csv", {"spec_locality": "[1975]"}),
    ])
    got = [r.reject_reason for r in prepare_lines(lines).orderBy("line_no").collect()]
    assert got == ["extra_cells", "missing_id", "bad_coordinates", "bad_coordinates", "bad_date", "bad_nested",
                   "bad_nested", "bad_scalar", None, None]


def test_upsert_and_decode(spark):
    # made-up lines: an id re-exported later with a blank locality, a padded twin, a rejected later line
    lines, files = _lines(spark, [
        ("b.csv", {"spec_locality": None}),
        ("a.csv", {}),
        ("a.csv", {"collection_object_id": " 101"}),
        ("b.csv", {"collection_object_id": "202", "attributedetail": json.dumps([{"attribute_type": "sex", "attribute_value": 12.5}])}),
        ("b.csv", {"collection_object_id": "303", "dec_lat": "north"}),
        ("a.csv", {"collection_object_id": "303"}),
    ])
    cat = build_catalogue(lines, files)
    rows = {r.specimen_id: r for r in cat.collect()}
    assert set(rows) == {"101", " 101", "202", "303"}
    assert rows["101"].spec_locality is None and rows["101"].export_file == "b.csv"
    assert rows["303"].export_file == "a.csv"
    assert rows["202"].decode_error == "attributedetail[0].attribute_value"
    assert rows["101"].decode_error is None
    hits = {r.specimen_id for r in search.filter_nested(cat, "sex", "male").collect()}
    assert hits == {"101", " 101", "303"}
    assert search.filter_nested(cat, "sex", "adult").count() == 0
    assert search.filter_nested(cat, "preservation", "frozen").count() == 0
    page = search.search_page(cat, "sex", "", scientific_name="cinereus cin")
    assert {r.specimen_id for r in page.collect()} == {"101", " 101", "303"}
    summary = results.specimen_summary(results.decodable(cat)).where("specimen_id = '303'").first()
    assert summary.coordinates == "35.10, -106.60"
    assert summary.label == "MUS:Mamm:101 | Sorex cinereus"
