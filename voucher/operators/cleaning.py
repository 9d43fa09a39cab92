"""Cleaning of raw export lines: white space, JSON kinds, coordinates, dates.

All steps are per-row Column expressions, so they run inside one projection
of the scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.dates import instant_from_parts, iso_parts
from voucher.functions.json_cells import with_json_cells
from voucher.functions.numbers import decimal_candidate, finite
from voucher.functions.text import WHITESPACE, normalize_cell
from voucher.sources.tables import CELL_COLUMNS, LINE_KEY

COORD_OK = "ok"
COORD_NOT_NUMERIC = "not_numeric"
COORD_OUT_OF_RANGE = "out_of_range"


def with_all_cells(lines: DataFrame) -> DataFrame:
    """Add any export column a table lacks as a null text column."""
    missing = [c for c in CELL_COLUMNS + ("trailing_cells",) if c not in lines.columns]
    if not missing:
        return lines
    return lines.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (export_file, line_no); repeated lines are identical copies.

    Copies of a line share every cell, so deduplication keeps any one; the
    aggregate is partial per map task before the shuffle.
    """
    return lines.dropDuplicates(list(LINE_KEY))


def normalize_cells(lines: DataFrame, cols: Iterable[str] = CELL_COLUMNS) -> DataFrame:
    """Apply normalize_cell to the listed text columns, all in one projection."""
    cols = set(cols)
    return lines.select(*[normalize_cell(F.col(c)).alias(c) if c in cols else F.col(c) for c in lines.columns])


def with_coordinates(lines: DataFrame, lat: str = "dec_lat", lon: str = "dec_long") -> DataFrame:
    """Add has_point_text, lat, lon and coord_status from normalized text cells.

    has_point_text: both cells non-null and non-empty (then a point is due);
    lat/lon: both values when both are finite decimals, else null;
    coord_status: ok, not_numeric or out_of_range when a point is due.
    """
    cols = lines.columns
    step = lines.select(
        "*",
        decimal_candidate(F.col(lat)).alias("__lat_d"),
        decimal_candidate(F.col(lon)).alias("__lon_d"),
    ).select("*", finite(F.col("__lat_d")).alias("__lat_f"), finite(F.col("__lon_d")).alias("__lon_f"))
    present = F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(lat) != "") & (F.col(lon) != "")
    lat_v, lon_v = F.col("__lat_f"), F.col("__lon_f")
    numeric = lat_v.isNotNull() & lon_v.isNotNull()
    in_range = lat_v.between(-90.0, 90.0) & lon_v.between(-180.0, 180.0)
    status = (
        F.when(~present, F.lit(None).cast("string"))
        .when(~numeric, F.lit(COORD_NOT_NUMERIC))
        .when(~in_range, F.lit(COORD_OUT_OF_RANGE))
        .otherwise(F.lit(COORD_OK))
    )
    return step.select(
        *cols,
        present.alias("has_point_text"),
        F.when(present & numeric, lat_v).alias("lat"),
        F.when(present & numeric, lon_v).alias("lon"),
        status.alias("coord_status"),
    )


def with_began_ts(lines: DataFrame, col: str = "began_date") -> DataFrame:
    """Add began_ts, the UTC instant of the normalized collecting date."""
    cols = lines.columns
    step = lines.select("*", iso_parts(F.col(col)).alias("__date_parts"))
    return step.select(*cols, instant_from_parts(F.col(col), F.col("__date_parts")).alias("began_ts"))


def cell_kinds(lines: DataFrame, cols: Iterable[str] = CELL_COLUMNS) -> DataFrame:
    """One row per line and non-null normalized cell, with its JSON kind.

    Expects normalized cells.  Output: export_file, line_no, column_name, kind.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in cols])
    exploded = lines.select(*LINE_KEY, F.inline(cells)).where(F.col("cell").isNotNull())
    return with_json_cells(exploded, ["cell"], kind_prefix="kind_").select(
        *LINE_KEY, "column_name", F.col("kind_cell").alias("kind")
    )


def _sql_chars(chars: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in chars)


# The cleaning and point rules stated in SQL over the raw export lines, for tests.
_WS_SQL = _sql_chars(WHITESPACE)
_CELLS_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE trim({c}, {_WS_SQL}) END AS {c}" for c in CELL_COLUMNS
)
NORMALIZED_LINES_SQL = f"""
SELECT export_file, line_no, {_CELLS_SQL}
FROM (SELECT DISTINCT ON (export_file, line_no) * FROM specimen_export ORDER BY export_file, line_no)
"""
_NUMBER_SQL = "regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({c} AS DOUBLE))"
_POINT_BASE_SQL = f"""
WITH n AS ({NORMALIZED_LINES_SQL}),
p AS (
  SELECT export_file, line_no,
         ({_NUMBER_SQL.format(c="dec_lat")}) AND ({_NUMBER_SQL.format(c="dec_long")}) AS numeric,
         TRY_CAST(dec_lat AS DOUBLE) AS lat_v, TRY_CAST(dec_long AS DOUBLE) AS lon_v
  FROM n WHERE dec_lat IS NOT NULL AND dec_long IS NOT NULL AND dec_lat <> '' AND dec_long <> ''
)
"""
POINTS_SQL = _POINT_BASE_SQL + """
SELECT export_file, line_no, CASE WHEN numeric THEN lat_v END AS lat, CASE WHEN numeric THEN lon_v END AS lon FROM p
"""
POINT_STATUS_SQL = _POINT_BASE_SQL + """
SELECT export_file, line_no,
       CASE WHEN NOT coalesce(numeric, false) THEN 'not_numeric'
            WHEN lat_v BETWEEN -90 AND 90 AND lon_v BETWEEN -180 AND 180 THEN 'ok'
            ELSE 'out_of_range' END AS status
FROM p
"""
