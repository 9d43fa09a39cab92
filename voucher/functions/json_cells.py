"""Strict JSON classification of text cells.

A cell is JSON only when it starts with ``{`` and ends with ``}`` (an
object) or starts with ``[`` and ends with ``]`` (an array) and the whole
text is exactly one valid JSON value.  Spark's ``try_parse_json`` already
refuses duplicate keys, NaN and Infinity, but it accepts trailing text after
the first value; wrapping the cell as ``[cell, "<end>"]`` and requiring the
sentinel to be the second and last element closes that gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_STRING = "string"

_SENTINEL = "end-of-cell-7f3a"


def _wrapped(c: Column, left: str, right: str) -> Column:
    return c.startswith(left) & c.endswith(right)


def looks_like_json(c: Column) -> Column:
    """True when the (stripped) cell is bracketed as an object or an array."""
    return _wrapped(c, "{", "}") | _wrapped(c, "[", "]")


def json_probe(c: Column) -> Column:
    """Variant ``[cell, "<end>"]`` for a bracketed cell, else null.

    This is the only parse of a cell: validity and value both come from it.
    """
    wrapped = F.concat(F.lit("["), c, F.lit(',"' + _SENTINEL + '"]'))
    return F.when(looks_like_json(c), F.try_parse_json(wrapped))


def probe_is_valid(probe: Column) -> Column:
    """True when the probed cell is exactly one valid JSON value."""
    return F.coalesce(
        (F.array_size(F.try_variant_get(probe, "$", "array<variant>")) == 2)
        & (F.try_variant_get(probe, "$[1]", "string") == F.lit(_SENTINEL)),
        F.lit(False),
    )


def kind_from_probe(c: Column, valid: Column) -> Column:
    """'object', 'array' or 'string' for a normalized cell; null for null."""
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(valid & c.startswith("{"), F.lit(KIND_OBJECT))
        .when(valid & c.startswith("["), F.lit(KIND_ARRAY))
        .otherwise(F.lit(KIND_STRING))
    )


def value_from_probe(probe: Column, valid: Column) -> Column:
    """The parsed cell as a variant when it is valid JSON, else null."""
    return F.when(valid, F.try_variant_get(probe, "$[0]", "variant"))


def with_json_cells(df: DataFrame, cols, kind_prefix: str = "k_", value_prefix: str | None = None) -> DataFrame:
    """Add the JSON kind (and optionally the parsed value) of each listed cell.

    Staged so that every cell is parsed once: probe, then validity, then
    kind and value from the probe.
    """
    cols = list(cols)
    probed = df.select("*", *[json_probe(F.col(c)).alias("__p_" + c) for c in cols])
    checked = probed.select("*", *[probe_is_valid(F.col("__p_" + c)).alias("__ok_" + c) for c in cols])
    out = [kind_from_probe(F.col(c), F.col("__ok_" + c)).alias(kind_prefix + c) for c in cols]
    if value_prefix is not None:
        out += [value_from_probe(F.col("__p_" + c), F.col("__ok_" + c)).alias(value_prefix + c) for c in cols]
    keep = [c for c in df.columns]
    return checked.select(*keep, *out)


def json_kind(c: Column) -> Column:
    """One-expression form of the kind, for use on a single column."""
    probe = json_probe(c)
    return kind_from_probe(c, probe_is_valid(probe))


def parse_json_cell(c: Column, kind: Column) -> Column:
    """Variant value of a cell whose kind is object or array, else null."""
    return F.when(kind.isin(KIND_OBJECT, KIND_ARRAY), F.try_parse_json(c))


def variant_type(v: Column) -> Column:
    """Type name of a variant value: STRING, OBJECT<...>, ARRAY<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object; false for anything else, SQL null included.

    Casting to an empty struct succeeds exactly for objects and is much
    cheaper than building the value's schema string.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_string(v: Column) -> Column:
    """True for a JSON string; false for anything else, SQL null included."""
    return F.coalesce(variant_type(v) == F.lit("STRING"), F.lit(False))


def is_absent_or_null(v: Column) -> Column:
    """Absent key (SQL null) or JSON null (type VOID)."""
    return v.isNull() | (variant_type(v) == F.lit("VOID"))


def field(v: Column, name: str) -> Column:
    """A key of a JSON object as a variant; null when absent."""
    return F.try_variant_get(v, "$." + name, "variant")


def array_items(v: Column) -> Column:
    """The elements of a JSON array; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_list(v: Column) -> Column:
    """The elements of a JSON array, or a bare object as a one-element list."""
    return F.when(is_object(v), F.array(v)).otherwise(array_items(v))
