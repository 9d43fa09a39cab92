"""Typing of the nested attribute and part lists, and the strict result check.

Specimen attributes and parts arrive as JSON text in two cells.  Three views
of them are needed:

* load checks (``nested_problem`` / ``scalar_problem``) on the raw JSON
  types, which decide whether a line is rejected;
* typed arrays (``typed_attributes`` / ``typed_parts``) for searching,
  faceting and flattening, where any scalar or object value is kept as text;
* the strict result shape (``decode_failure_path``): the first field that
  keeps a record from being shown, or null when it can be shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from voucher.functions.json_cells import (
    KIND_ARRAY,
    KIND_OBJECT,
    KIND_STRING,
    array_items,
    as_list,
    field,
    is_absent_or_null,
    is_object,
    is_string,
)

ATTRIBUTE_FIELDS = ("attribute_type", "attribute_value", "attribute_remark", "attribute_date")
PART_FIELDS = ("partID", "part_name", "condition", "disposition", "part_remark", "part_barcode")

ATTRIBUTE = StructType([StructField(f, StringType()) for f in ATTRIBUTE_FIELDS])
ATTRIBUTES = ArrayType(ATTRIBUTE)
_PART_TEXT = StructType([StructField(f, StringType()) for f in PART_FIELDS + ("part_attributes",)])
PART = StructType([StructField(f, StringType()) for f in PART_FIELDS] + [StructField("part_attributes", ATTRIBUTES)])
PARTS = ArrayType(PART)

# Fields the result shape requires to be strings, then the optional ones.
RESULT_TEXT_FIELDS = ("guid", "species", "relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality")
REQUIRED_TEXT_FIELDS = ("guid", "species")


def _objects_only(items: Column) -> Column:
    return F.coalesce(F.forall(items, is_object), F.lit(False))


def _object_or_object_list(v: Column) -> Column:
    return is_object(v) | _objects_only(array_items(v))


def nested_problem(ad: Column, ad_items: Column, pd: Column, pd_items: Column) -> Column:
    """True when a list cell is not an object or list of objects, or a part's
    part_attributes is present, non-null and not an object or list of objects.

    ``ad_items`` / ``pd_items`` are the list cells as for ``scalar_problem``.
    """
    ad_bad = ad.isNotNull() & ~_objects_only(ad_items)
    pd_bad = pd.isNotNull() & ~_objects_only(pd_items)

    def part_attrs_bad(p: Column) -> Column:
        pa = field(p, "part_attributes")
        return is_object(p) & ~is_absent_or_null(pa) & ~_object_or_object_list(pa)

    pa_bad = F.coalesce(F.exists(pd_items, part_attrs_bad), F.lit(False))
    return ad_bad | pd_bad | pa_bad


def _object_valued(e: Column, *names: str) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | is_object(field(e, n))
    return out


def scalar_problem(kinds: dict[str, Column], ad_items: Column, pd_items: Column) -> Column:
    """True when an indexed text field holds a JSON object.

    ``ad_items`` / ``pd_items`` are the list cells as arrays of variants (a
    bare object as a one-element list).  ``kinds`` maps guid, guid_prefix, scientific_name and relatedcatalogeditems
    to their JSON kind columns.
    """
    top = F.lit(False)
    for k in kinds.values():
        top = top | F.coalesce(k == F.lit(KIND_OBJECT), F.lit(False))

    def attr_bad(e: Column) -> Column:
        return _object_valued(e, "attribute_type", "attribute_value")

    in_attrs = F.coalesce(F.exists(ad_items, attr_bad), F.lit(False))
    in_parts = F.coalesce(
        F.exists(pd_items, lambda p: F.coalesce(F.exists(as_list(field(p, "part_attributes")), attr_bad), F.lit(False))),
        F.lit(False),
    )
    return top | in_attrs | in_parts


def typed_attributes(cell: Column) -> Column:
    """array<struct<attribute_type, attribute_value, attribute_remark, attribute_date>>.

    A bare object is a one-element list; any non-string value is kept as its
    JSON text.  Null for a null cell.
    """
    return F.from_json(cell, ATTRIBUTES)


def typed_parts(cell: Column) -> Column:
    """array<part struct>, each part's part_attributes typed as typed_attributes."""
    raw = F.from_json(cell, ArrayType(_PART_TEXT))
    return F.transform(
        raw,
        lambda p: F.struct(
            *[p[f].alias(f) for f in PART_FIELDS],
            F.from_json(p["part_attributes"], ATTRIBUTES).alias("part_attributes"),
        ),
    )


def _first_failure(paths: Column) -> Column:
    return F.try_element_at(F.filter(paths, lambda x: x.isNotNull()), F.lit(1))


def _optional_ok(v: Column) -> Column:
    return is_absent_or_null(v) | is_string(v)


def _attribute_failure(e: Column, prefix: Column) -> Column:
    out = F.when(~is_object(e), prefix)
    for name in ("attribute_type", "attribute_value"):
        out = out.when(~is_string(field(e, name)), F.concat(prefix, F.lit("." + name)))
    for name in ("attribute_remark", "attribute_date"):
        out = out.when(~_optional_ok(field(e, name)), F.concat(prefix, F.lit("." + name)))
    return out


def _indexed(prefix: Column, i: Column) -> Column:
    return F.concat(prefix, F.lit("["), i.cast("string"), F.lit("]"))


def _attribute_list_failure(items: Column, prefix: Column) -> Column:
    return _first_failure(F.transform(items, lambda e, i: _attribute_failure(e, _indexed(prefix, i))))


def _part_failure(p: Column, prefix: Column) -> Column:
    out = F.when(~is_object(p), prefix)
    for name in ("partID", "part_name"):
        out = out.when(~is_string(field(p, name)), F.concat(prefix, F.lit("." + name)))
    for name in ("condition", "disposition", "part_remark", "part_barcode"):
        out = out.when(~_optional_ok(field(p, name)), F.concat(prefix, F.lit("." + name)))
    pa = field(p, "part_attributes")
    pa_prefix = F.concat(prefix, F.lit(".part_attributes"))
    pa_items = array_items(pa)
    out = out.when(~is_absent_or_null(pa) & pa_items.isNull(), pa_prefix)
    return out.otherwise(F.when(~is_absent_or_null(pa), _attribute_list_failure(pa_items, pa_prefix)))


def decode_failure_path(text: dict[str, Column], kinds: dict[str, Column], ad_v: Column, pd_v: Column) -> Column:
    """Path of the first field that does not fit the strict result shape.

    Checks guid, species, relatedcatalogeditems, dec_lat, dec_long,
    spec_locality, partdetail, attributedetail in that order; list elements
    are numbered from 0 (e.g. ``attributedetail[1].attribute_value``).  Null
    when the record fits.  ``text`` and ``kinds`` map field names to the
    normalized cells and their JSON kinds.
    """
    out = None
    for name in RESULT_TEXT_FIELDS:
        bad = kinds[name] != F.lit(KIND_STRING)
        if name in REQUIRED_TEXT_FIELDS:
            bad = text[name].isNull() | bad
        else:
            bad = text[name].isNotNull() & bad
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    pd_items = F.when(kinds["partdetail"] == F.lit(KIND_ARRAY), array_items(pd_v))
    ad_items = F.when(kinds["attributedetail"] == F.lit(KIND_ARRAY), array_items(ad_v))
    out = out.when(text["partdetail"].isNotNull() & pd_items.isNull(), F.lit("partdetail"))
    part_fail = _first_failure(F.transform(pd_items, lambda p, i: _part_failure(p, _indexed(F.lit("partdetail"), i))))
    out = out.when(part_fail.isNotNull(), part_fail)
    out = out.when(text["attributedetail"].isNotNull() & ad_items.isNull(), F.lit("attributedetail"))
    return out.otherwise(_attribute_list_failure(ad_items, F.lit("attributedetail")))


def element_rows(accepted: DataFrame) -> DataFrame:
    """One row per attribute, part and part attribute of each line.

    Expects export_file, line_no, collection_object_id, attributes and parts
    (typed arrays).  Output columns: export_file, line_no, source_list,
    part_pos, pos, collection_object_id, the four attribute fields, part_id,
    part_name, condition, disposition, part_remark, part_barcode.
    """
    keys = ["export_file", "line_no", "collection_object_id"]
    part_fields = {("part_id" if f == "partID" else f): f for f in PART_FIELDS}

    def row(source: str, part_pos: Column, pos: Column, attribute: Column | None = None, part: Column | None = None) -> Column:
        null = F.lit(None).cast("string")
        return F.struct(
            F.lit(source).alias("source_list"), part_pos.cast("int").alias("part_pos"), pos.cast("int").alias("pos"),
            *[(null if attribute is None else attribute[f]).alias(f) for f in ATTRIBUTE_FIELDS],
            *[(null if part is None else part[f]).alias(name) for name, f in part_fields.items()],
        )

    own = F.transform("attributes", lambda e, i: row("attribute", F.lit(-1), i, attribute=e))
    parts = F.transform("parts", lambda p, i: row("part", i, i, part=p))
    nested = F.flatten(F.transform("parts", lambda p, i: F.coalesce(
        F.transform(p["part_attributes"], lambda e, j: row("part_attribute", i, j, attribute=e)), F.array())))
    rows = accepted.select(*keys, F.explode(F.array(own, parts, nested)).alias("rows")).select(*keys, F.inline("rows"))
    return rows.select("export_file", "line_no", "source_list", "part_pos", "pos", "collection_object_id", *ATTRIBUTE_FIELDS, *part_fields)
