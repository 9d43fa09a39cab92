"""Add columns that Python computes from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voucher.session import ship_to_workers

CODEC = "zstd"


def pack(text: bytes) -> bytes:
    """A text compressed for a shuffle, led by its length."""
    return len(text).to_bytes(8, "little") + (pa.compress(text, codec=CODEC, asbytes=True) if text else b"")


def packed_size(data: bytes | None) -> int:
    return int.from_bytes(data[:8], "little") if data else 0


def unpack(data: bytes | None) -> bytes:
    size = packed_size(data)
    return pa.decompress(data[8:], size, codec=CODEC, asbytes=True) if size else b""


Compute = Callable[..., dict[str, object]]


def with_text_columns(
    df: DataFrame, text_col: str, start: Callable[[], Compute], fields: str, keep_text: bool = True, batch_bytes: int = 4_000_000,
    also: str | None = None, packed: bool = False,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` computed from its texts.

    ``start`` runs once per task and returns the function that maps UTF-8
    texts (null: empty) to one sequence per new column.  It is called with at
    most ``batch_bytes`` of text at a time, or with one longer text, so memory
    follows the longest text and not the table.  The values of the column
    ``also``, if given, are its second argument and leave the table.  With
    ``packed`` the texts come as ``pack`` makes them.  A column
    of ``df`` that bears a new column's name is replaced.  No rows move
    between partitions.
    """
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names and f.name != also and (keep_text or f.name != text_col)]
    names = [f.name for f in kept]
    source = df.select(*[f"`{n}`" for n in dict.fromkeys([*names, text_col, *([also] if also else [])])])
    arrow = to_arrow_schema(new)
    size_of, read = (packed_size, unpack) if packed else (lambda t: len(t or b""), lambda t: t or b"")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary())
            first, size = 0, 0
            for i in range(len(texts) + 1):
                now = size_of(texts[i].as_py()) if i < len(texts) else 0
                if i > first and (i == len(texts) or size + now > batch_bytes):
                    beside = [batch.column(also).slice(first, i - first).to_pylist()] if also else []
                    made = compute([read(t) for t in texts.slice(first, i - first).to_pylist()], *beside)
                    old = [batch.column(n).slice(first, i - first) for n in names]
                    columns = [*old, *(x.cast(f.type) if isinstance(x := made[f.name], pa.Array) else pa.array(x, f.type) for f in arrow)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*names, *new.names])
                    first, size = i, 0
                size += now

    return source.mapInArrow(run, StructType([*kept, *new.fields]))


ship_to_workers(__name__)
