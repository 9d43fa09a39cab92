"""From raw export lines to the specimen catalogue: rejects and upsert.

The catalogue holds one record per raw ``collection_object_id`` (exact
text).  Lines are applied in load order -- the file's ``exported_at``, then
``export_file``, then ``line_no`` -- and the last accepted line of an id
replaces the whole record, so a later null erases an earlier value.  Lines
that break the catalogue's schema are rejected with the first reason that
applies and never replace an accepted line.

Scale notes: every per-line step is a projection of the scan.  The upsert is
one hash aggregation keyed by the record id whose ``max_by`` is combined map
side, so even an id carried by a large share of all lines leaves each map
task as a single partial row.  The manifest side of the join is projected to
two columns and broadcast only under a proven row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.functions.json_cells import as_list, with_json_cells
from voucher.functions.raw_json import quoted_values
from voucher.functions.text import normalize_cell
from voucher.operators.cleaning import COORD_OK, with_all_cells, with_began_ts, with_coordinates
from voucher.operators.nested import (
    RESULT_TEXT_FIELDS,
    decode_failure_path,
    element_rows,
    nested_problem,
    scalar_problem,
    typed_attributes,
    typed_parts,
)
from voucher.sources.tables import CELL_COLUMNS, LINE_KEY

EXTRA_CELLS = "extra_cells"
MISSING_ID = "missing_id"
BAD_COORDINATES = "bad_coordinates"
BAD_DATE = "bad_date"
BAD_NESTED = "bad_nested"
BAD_SCALAR = "bad_scalar"
REJECT_REASONS = (EXTRA_CELLS, MISSING_ID, BAD_COORDINATES, BAD_DATE, BAD_NESTED, BAD_SCALAR)

# Columns of a catalogue record, in table order.
CATALOGUE_COLUMNS = (
    "specimen_id", "guid", "guid_prefix", "scientific_name", "species", "dec_lat", "dec_long", "lat", "lon",
    "began_date", "began_ts", "spec_locality", "relatedcatalogeditems", "attributedetail", "partdetail",
    "collectors", "othercatalognumbers", "remarks", "export_file", "line_no",
)
LIST_COLUMNS = ("attributedetail", "partdetail")
# Cells whose JSON kind the load checks and the result shape need.
KIND_COLUMNS = ("guid", "guid_prefix", "scientific_name", "relatedcatalogeditems") + tuple(
    c for c in RESULT_TEXT_FIELDS if c not in ("guid",)
) + LIST_COLUMNS
KIND_COLUMNS = tuple(dict.fromkeys(KIND_COLUMNS))


def _kind(c: str) -> str:
    return "k_" + c


def prepare_lines(raw_lines: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Clean and check every export line; no shuffle.

    Output: export_file, line_no, raw_id (the untouched record id), the
    fifteen normalized cells, trailing_cells, has_point_text, lat, lon,
    coord_status, began_ts, k_<col> JSON kinds, v_attributedetail and
    v_partdetail (the parsed lists as variants) and reject_reason (null for
    accepted lines).  Cells named in ``keep_raw`` are also carried untouched
    as raw_<name>.
    """
    lines = with_all_cells(raw_lines)
    base = lines.select(
        *LINE_KEY,
        F.col("collection_object_id").alias("raw_id"),
        *[normalize_cell(F.col(c)).alias(c) for c in CELL_COLUMNS],
        F.col("trailing_cells"),
        *[F.col(c).alias("raw_" + c) for c in keep_raw],
    )
    base = with_began_ts(with_coordinates(base))
    parsed = with_json_cells(base, [c for c in KIND_COLUMNS if c not in LIST_COLUMNS], kind_prefix="k_")
    parsed = with_json_cells(parsed, LIST_COLUMNS, kind_prefix="k_", value_prefix="v_")
    parsed = parsed.select("*", as_list(F.col("v_attributedetail")).alias("ad_items"), as_list(F.col("v_partdetail")).alias("pd_items"))
    trailing = F.col("trailing_cells")
    raw_id = F.col("raw_id")
    reason = (
        F.when(trailing.isNotNull() & (trailing != F.lit("")), F.lit(EXTRA_CELLS))
        .when(raw_id.isNull() | (raw_id == F.lit("")), F.lit(MISSING_ID))
        .when(F.col("coord_status").isNotNull() & (F.col("coord_status") != F.lit(COORD_OK)), F.lit(BAD_COORDINATES))
        .when(F.col("began_date").isNotNull() & F.col("began_ts").isNull(), F.lit(BAD_DATE))
        .when(nested_problem(F.col("attributedetail"), F.col("ad_items"), F.col("partdetail"), F.col("pd_items")), F.lit(BAD_NESTED))
        .when(
            scalar_problem(
                {c: F.col(_kind(c)) for c in ("guid", "guid_prefix", "scientific_name", "relatedcatalogeditems")},
                F.col("ad_items"), F.col("pd_items"),
            ),
            F.lit(BAD_SCALAR),
        )
    )
    # The guard on spark_partition_id() never fires, but it makes the reason
    # non-deterministic: the optimizer then keeps later filters on
    # reject_reason above this projection instead of copying the whole check
    # tree (and every JSON parse under it) into each filter.
    reason = F.when(F.spark_partition_id() < 0, F.lit(None).cast("string")).otherwise(reason)
    return parsed.select("*", reason.alias("reject_reason")).drop("ad_items", "pd_items")


def rejected_lines(prepared: DataFrame) -> DataFrame:
    """Distinct rejected lines with their reason (one row per export_file, line_no)."""
    return prepared.where(F.col("reject_reason").isNotNull()).dropDuplicates(list(LINE_KEY))


def accepted_lines(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("reject_reason").isNull())


def file_order(files: DataFrame) -> DataFrame:
    """export_file -> exported_at, one row per file of the manifest."""
    return files.select("export_file", "exported_at").dropDuplicates(["export_file"])


def with_load_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's exported_at to each line (small manifest broadcast)."""
    return lines.join(file_order(files), "export_file", "left")


def _load_key() -> F.Column:
    return F.struct("exported_at", "export_file", "line_no")


_CARRIED = tuple(c for c in CATALOGUE_COLUMNS if c != "specimen_id") + tuple(_kind(c) for c in KIND_COLUMNS) + (
    "exported_at", "v_attributedetail", "v_partdetail",
)


def upsert_winners(prepared: DataFrame, files: DataFrame, carried: Sequence[str] = _CARRIED, per_file: bool = False) -> DataFrame:
    """Last accepted line per raw id in load order, as specimen_id and the ``carried`` columns.

    One aggregation keyed by raw_id; identical repeated lines tie on the
    load key and carry equal values, so whichever is kept is the same.  With
    ``per_file`` each file keeps its own last line of an id.
    """
    ordered = with_load_order(accepted_lines(prepared), files)
    keys = [F.col("raw_id").alias("specimen_id"), *(["export_file"] if per_file else [])]
    won = ordered.groupBy(*keys).agg(F.max_by(F.struct(*carried), _load_key()).alias("w"))
    return won.select("specimen_id", *[F.col("w." + c).alias(c) for c in carried])


# Field types in a list cell's variant schema that Spark's JSON reader would
# re-serialize: numbers, booleans, mixed types and nested objects or lists
# (a part's own part_attributes list excepted).
_REWRITTEN_TYPES = r"(BIGINT|DECIMAL|DOUBLE|FLOAT|BOOLEAN|VARIANT|INT|SMALLINT|TINYINT)|: (OBJECT|ARRAY)<"


def as_written(c: str) -> F.Column:
    """A list cell whose field values keep their written text when typed.

    Only cells that hold numbers, booleans, objects or lists in a field are
    sent to Python, alone; all others stay as they are.
    """
    schema = F.regexp_replace(F.schema_of_variant(F.col("v_" + c)), r"part_attributes: (ARRAY<OBJECT<|OBJECT<)", "")
    return F.coalesce(quoted_values(F.when(schema.rlike(_REWRITTEN_TYPES), F.col(c))), F.col(c))


def accepted_versions(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """Every accepted line once, with its load order, arrival, name and typed attributes."""
    arrived = files.select("export_file", "exported_at", "received_at").dropDuplicates(["export_file"])
    lines = accepted_lines(prepared).dropDuplicates(list(LINE_KEY)).join(arrived, "export_file")
    return lines.select(
        F.col("raw_id").alias("specimen_id"), _load_key().alias("load_key"), "received_at", "scientific_name",
        typed_attributes(as_written("attributedetail")).alias("attributes"),
    )


def with_typed_lists(catalogue: DataFrame) -> DataFrame:
    """Add typed attributes / parts arrays and decode_error to catalogue records."""
    ad_v, pd_v = F.col("v_attributedetail"), F.col("v_partdetail")
    text = {c: F.col(c) for c in RESULT_TEXT_FIELDS + ("attributedetail", "partdetail")}
    kinds = {c: F.col(_kind(c)) for c in RESULT_TEXT_FIELDS + ("attributedetail", "partdetail")}
    return catalogue.select(
        "*",
        typed_attributes(as_written("attributedetail")).alias("attributes"),
        typed_parts(as_written("partdetail")).alias("parts"),
        decode_failure_path(text, kinds, ad_v, pd_v).alias("decode_error"),
    )


def build_catalogue(raw_lines: DataFrame, files: DataFrame) -> DataFrame:
    """The full catalogue: its stored columns plus typed lists and decode_error."""
    return catalogue_of(prepare_lines(raw_lines), files)


def catalogue_of(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """The catalogue of ``build_catalogue`` from lines already checked."""
    return with_typed_lists(upsert_winners(prepared, files))


def catalogue_table(catalogue: DataFrame) -> DataFrame:
    """Only the catalogue's stored columns, in table order."""
    return catalogue.select(*CATALOGUE_COLUMNS)


def upsert_versions(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """Winning line and number of distinct accepted lines per raw id.

    Two aggregations: the first removes repeated copies of a line keyed by
    (id, file, line), spreading even a very frequent id over many tasks; the
    second picks the winner and counts lines per id with map-side combining.
    """
    ordered = with_load_order(accepted_lines(prepared), files).select("raw_id", "exported_at", *LINE_KEY)
    per_line = ordered.dropDuplicates(["raw_id", *LINE_KEY])
    won = per_line.groupBy(F.col("raw_id").alias("specimen_id")).agg(
        F.max_by(F.struct(*LINE_KEY), _load_key()).alias("w"), F.count(F.lit(1)).alias("n_versions")
    )
    return won.select("specimen_id", "w.export_file", "w.line_no", "n_versions")


def typed_elements(prepared: DataFrame) -> DataFrame:
    """One row per attribute, part and part attribute of each accepted line.

    Field values are text as written in the cell, as in the catalogue.
    """
    accepted = accepted_lines(prepared).dropDuplicates(list(LINE_KEY)).select(
        *LINE_KEY,
        F.col("raw_id").alias("collection_object_id"),
        typed_attributes(as_written("attributedetail")).alias("attributes"),
        typed_parts(as_written("partdetail")).alias("parts"),
    )
    return element_rows(accepted)
