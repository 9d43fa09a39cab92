"""JSON list cells whose field values stay exactly as written.

Spark's JSON reader writes numbers, lists and objects anew when a text is
asked for, which changes their spacing and number format.  For the rare
cells that hold such values, ``quoted_values`` turns each of them into a
JSON string of its own text first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from voucher.session import ship_to_workers


def _decode(s: str, i: int) -> tuple[object, int]:
    """(value, end) of the JSON value starting at s[i]."""
    return json.JSONDecoder().raw_decode(s, i)


def _skip(s: str, i: int) -> int:
    while s[i] in " \t\n\r":
        i += 1
    return i


def _members(s: str, i: int) -> Iterator[tuple[str | None, int, int, object]]:
    """(key, start, end, value) of each member of the object or array at s[i]; arrays have no keys."""
    keyed, i = s[i] == "{", _skip(s, i + 1)
    while s[i] not in "}]":
        key = None
        if keyed:
            key, i = _decode(s, i)
            i = _skip(s, _skip(s, i) + 1)
        value, end = _decode(s, i)
        yield key, i, end, value
        i = _skip(s, end)
        if s[i] == ",":
            i = _skip(s, i + 1)


def quote_values(s: str, i: int = 0) -> str:
    """The list (or single object) at s[i] with every non-string field value as a string of its text."""
    i = _skip(s, i)
    if s[i] == "[":
        return "[" + ",".join(quote_values(s, a) if s[a] == "{" else s[a:b] for _, a, b, _ in _members(s, i)) + "]"
    fields = []
    for key, start, end, value in _members(s, i):
        if key == "part_attributes" and isinstance(value, (dict, list)):
            text = quote_values(s, start)
        else:
            text = s[start:end] if value is None or isinstance(value, str) else json.dumps(s[start:end])
        fields.append(f"{json.dumps(key)}:{text}")
    return "{" + ",".join(fields) + "}"


def quoted_values(cell: Column) -> Column:
    """``quote_values`` of valid JSON cells, in Arrow batches; null stays null."""

    def convert(cells: pd.Series) -> pd.Series:
        return cells.map(quote_values, na_action="ignore")

    return F.pandas_udf(convert, "string")(cell)


ship_to_workers(__name__)
