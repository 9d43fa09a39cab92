"""Splitting whole CSV files, held as one text each, into records.

The text is walked once and its records leave in small batches, so a large
file needs little more memory than its own text.  Only this step sees a file
as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

RECORDS_SCHEMA = "delivery_no bigint, line_no int, header string, record string"
BATCH_BYTES = 1_000_000
# Up to the next line break outside of quotes; an open quote reaches to the end.
_RECORD = re.compile(rb'(?:[^"\n]++|"[^"]*+"?+)*+')


def _records(content: memoryview) -> Iterator[bytes]:
    """The records that are not empty, header first; a leading byte-order mark is left out and CRLF becomes LF."""
    at = 3 if content[:3].tobytes() == b"\xef\xbb\xbf" else 0
    while at < len(content):
        end = _RECORD.match(content, at).end()
        record = content[at : end + 1].tobytes().replace(b"\r\n", b"\n")
        record = record[:-1] if end < len(content) else record
        if record:
            yield record
        at = end + 1


def file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (delivery_no, line_no, header, record) of files in (delivery_no, content); data records count from 1."""

    def batch(delivery, first, header, records):
        return pa.RecordBatch.from_arrays(
            [
                pa.array([delivery] * len(records), pa.int64()), pa.array(range(first, first + len(records)), pa.int32()),
                *[pa.array(texts, pa.binary()).view(pa.string()) for texts in ([header] * len(records), records)],
            ],
            ["delivery_no", "line_no", "header", "record"],
        )

    for files in batches:
        for delivery, content in zip(files.column(0), files.column(1), strict=True):
            if not content.is_valid:
                continue
            found = _records(memoryview(content.as_buffer()))
            header = next(found, b"")
            first, held, size = 1, [], 0
            for record in found:
                held.append(record)
                size += len(record) + len(header)
                if size >= BATCH_BYTES:
                    yield batch(delivery.as_py(), first, header, held)
                    first, held, size = first + len(held), [], 0
            if held:
                yield batch(delivery.as_py(), first, header, held)
