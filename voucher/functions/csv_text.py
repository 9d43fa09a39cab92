"""Splitting CSV text into records and cells, in Spark expressions only.

A cell is quoted as a whole or not at all, and quotes inside a quoted cell
are doubled.  Text between an odd and the next quote is therefore inside a
cell, doubled quotes included, and a separator counts only outside of it.
Backslashes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a separator while the text is put together again.  The same character
# in the data is followed by "a" meanwhile, so no text is mistaken for a mark.
_MARK = "\x01"
BYTE_ORDER_MARK = "\ufeff"


def split_outside_quotes(text: Column, separator: str) -> Column:
    """The parts of ``text`` between separators that stand outside quotes."""
    segments = F.transform(
        F.split(F.replace(text, F.lit(_MARK), F.lit(_MARK + "a")), '"'),
        lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(separator), F.lit(_MARK + "b"))).otherwise(s),
    )
    parts = F.split(F.array_join(segments, '"'), _MARK + "b")
    return F.transform(parts, lambda p: F.replace(p, F.lit(_MARK + "a"), F.lit(_MARK)))


def cell_value(cell: Column) -> Column:
    """A cell without its quotes; an unquoted empty cell is null, a quoted one ''."""
    quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(cell != "", cell)


def record_cells(record: Column) -> Column:
    """The cells of one CSV record, however many."""
    return F.transform(split_outside_quotes(record, ","), cell_value)


def named_cells(header: Column, cells: Column) -> Column:
    """array<struct<column_no, column_name, value>>: one entry per header column.

    Columns are told apart by position, so blank and repeated names keep
    their cells; a record shorter than the header has null for the rest.
    """
    return F.transform(
        header,
        lambda name, i: F.struct(
            (i + 1).cast("int").alias("column_no"), F.coalesce(name, F.lit("")).alias("column_name"), F.get(cells, i).alias("value")
        ),
    )


def cell_of(named: Column, name: str) -> Column:
    """The cell under a header name, the last one if the name repeats; null where there is none."""
    return F.try_element_at(F.filter(named, lambda c: c["column_name"] == name), F.lit(-1))["value"]
