"""Plan shape of searches over a stored catalogue, and the base-row search cases."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voucher import api
from voucher.operators.load import CATALOGUE_COLUMNS
from voucher.sources.tables import CELL_COLUMNS

SCHEMA = "export_file string, line_no bigint, " + ", ".join(f"{c} string" for c in CELL_COLUMNS) + ", trailing_cells string"
# A made-up specimen export line used as the base for every case.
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


@pytest.fixture(scope="module")
def base_catalogue(spark):
    row = ("a.csv", 1, *[BASE.get(c) for c in CELL_COLUMNS], None)
    no_name = ("a.csv", 2, *[dict(BASE, collection_object_id="102", guid="MUS:Mamm:102", scientific_name=None).get(c) for c in CELL_COLUMNS], None)
    lines = spark.createDataFrame([row, no_name], SCHEMA)
    files = spark.createDataFrame([("a.csv",)], "export_file string").select("export_file", F.current_timestamp().alias("exported_at"))
    return api.build_catalogue(lines, files).persist()


@pytest.mark.parametrize("atype,value,name,expected", [
    ("sex", "male", None, {"101", "102"}),
    ("sex", "Female", None, set()),
    ("sex", "adult", None, set()),
    ("sex", "f?m*e", None, {"101", "102"}),
    ("sex", "f_m%e", None, set()),
    ("sex", "fem\\", None, set()),
    ("sex", "", None, {"101", "102"}),
    ("", "female", None, set()),
    ("preservation", "frozen", None, set()),
    ("sex", "female", "cinereus cin", {"101"}),
    ("sex", "female", "", {"101"}),
])
def test_base_row_searches(base_catalogue, atype, value, name, expected):
    page = api.search_by_name_and_attribute(base_catalogue, name, atype, value)
    assert {r.specimen_id for r in page.collect()} == expected


def test_search_plan_over_stored_catalogue(spark, base_catalogue):
    path = os.path.join(tempfile.mkdtemp(prefix="catalogue-"), "v1")
    stored = base_catalogue.select(*CATALOGUE_COLUMNS, "attributes", "parts", "decode_error")
    stored.write.parquet(path)
    catalogue = spark.read.parquet(path)
    page = api.search_by_name_and_attribute(catalogue, "cin", "sex", "male")
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "hashpartitioning" not in plan.lower()
    assert "EvalPython" not in plan
    pushed = api.filter_wildcard(catalogue, "scientific_name", "cin")._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(scientific_name,cin)" in pushed
