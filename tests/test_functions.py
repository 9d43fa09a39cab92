"""Column builders on small rows the tests build, odd rows included."""

import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as bf
from voucher.functions.dates import parse_instant
from voucher.functions.json_cells import json_kind
from voucher.functions.numbers import finite_decimal
from voucher.functions.text import normalize_cell


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@settings(max_examples=40, deadline=None)
@given(st.one_of(st.none(), st.text(alphabet=" \t 　\u001cxy\n", max_size=6)))
def test_normalize_matches_python_strip(spark, value):
    got = _one(spark, value, normalize_cell)
    want = None if value in (None, "") else value.strip()
    assert got == want
    # A blank cell becomes "", which a second pass turns into null; all else is stable.
    again = _one(spark, got, normalize_cell)
    assert again == (None if got == "" else got)


@pytest.mark.parametrize("cell,kind", [
    ("[no locality]", "string"),
    ("[1] and [2]", "string"),
    ("[1975]", "array"),
    ("12", "string"),
    ('{"a":1,"a":2}', "string"),
    ("[NaN]", "string"),
    ('{"a": [1, {"b": null}]}', "object"),
    ("[1]]", "string"),
    ("[]", "array"),
])
def test_json_kind(spark, cell, kind):
    assert _one(spark, cell, json_kind) == kind
    assert bf.kind(cell) == kind


@pytest.mark.parametrize("text,expected", [
    ("35.10", 35.1), ("0", 0.0), (".5", 0.5), ("-1e2", -100.0), ("nan", None), ("inf", None),
    ("35,10", None), ("1d", None), ("0x1p3", None), ("1e999", None), ("north", None),
])
def test_finite_decimal(spark, text, expected):
    assert _one(spark, text, finite_decimal) == expected


@pytest.mark.parametrize("text,expected", [
    ("1998", datetime(1998, 1, 1, tzinfo=timezone.utc)),
    ("1998-07", datetime(1998, 7, 1, tzinfo=timezone.utc)),
    ("1998-07-04T10:30:00+02:00", datetime(1998, 7, 4, 8, 30, tzinfo=timezone.utc)),
    ("1998-07-04T10:30:00.5Z", datetime(1998, 7, 4, 10, 30, 0, 500000, tzinfo=timezone.utc)),
    ("1998-02-30", None),
    ("1998-7-4", None),
    ("1998-07-04 10:30:00", None),
    ("", None),
    ("   ", None),
    ("0", datetime(1970, 1, 1, tzinfo=timezone.utc)),
    ("-86400000", datetime(1969, 12, 31, tzinfo=timezone.utc)),
    ("1998-07-04T24:00", None),
])
def test_parse_instant(spark, text, expected):
    got = _one(spark, text, parse_instant)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=timezone.utc) == expected.replace(tzinfo=None).replace(tzinfo=timezone.utc) if got.tzinfo is None else got == expected
    assert bf.instant(text) == expected


def test_words_split():
    from voucher.functions.text import python_words

    assert python_words("O'Brien 3.5 Ünïcode") == ["o", "brien", "3", "5", "ünïcode"]
    assert re.fullmatch(r"\w+", "x")
