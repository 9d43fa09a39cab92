"""Measurements, histories, strict loads, station files and ranked search against plain Python."""

import csv
import io
import json
import math
import os

import pytest
import regex
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.functions.raw_json import quote_values
from voucher.operators import load
from voucher.plans import common


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def state(spark, folder):
    """Accepted and rejected lines as the load sees them, and the catalogue of plain Python."""
    lines, files = table_rows(folder, "specimen_export"), table_rows(folder, "export_files")
    refused = {(r.export_file, r.line_no): r.reject_reason for r in common.prepared(spark, folder).collect() if r.reject_reason}
    distinct = {(r["export_file"], r["line_no"]): r for r in lines}
    return distinct, refused, {f["export_file"]: f for f in files}, bf.catalogue(lines, files)


def percentile(values, p):
    values = sorted(values)
    return next(v for i, v in enumerate(values, 1) if i * 100 >= p * len(values))


def number(text):
    m = regex.fullmatch(r"([0-9]+(?:\.[0-9]+)?)\s*[A-Za-z]*", text.strip()) if isinstance(text, str) else None
    return float(m[1]) if m else None


def measured(rows):
    for sid, row in rows.items():
        for pos, e in enumerate(bf.attributes(row)):
            kind, value = bf.text_of(e.get("attribute_type")), bf.text_of(e.get("attribute_value"))
            if kind is not None and number(value) is not None:
                yield sid, bf.normalize(row["species"]), pos, kind, number(value)


def _checked(spark, folder):
    from voucher.operators.stations import station_lines

    return station_lines(spark.read.parquet(f"{folder}/station_csv.parquet"))


def test_values_stay_as_written():
    cell = '[ {"a" : 12.50, "b":"x\\"", "c": [1,  2.0], "n":null, "part_attributes":[{"v":1.0}]}, {} ]'
    want = [{"a": "12.50", "b": 'x"', "c": "[1,  2.0]", "n": None, "part_attributes": [{"v": "1.0"}]}, {}]
    assert json.loads(quote_values(cell)) == want
