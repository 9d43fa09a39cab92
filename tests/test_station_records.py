"""Splitting large station files, on a file made up for the test."""

import csv
import io

import pyarrow as pa

from voucher.functions.file_records import BATCH_BYTES, file_records


def test_a_large_file_leaves_in_small_batches():
    lines = [f'{i},"a ""b""\r\nc, {i}",\u00e9{"x" * 200}' for i in range(20_000)]
    text = "\ufeff\r\nid,note,text\r\n" + "\r\n\r\n".join(lines) + '\r\n\x01last,"open\n'
    files = pa.RecordBatch.from_pydict({"delivery_no": pa.array([7, 8, 9]), "content": pa.array([text.encode(), None, b"id\n"])})
    batches = list(file_records(iter([files])))
    assert len(batches) > 4 and max(b.nbytes for b in batches) < 2 * BATCH_BYTES
    found = pa.Table.from_batches(batches).to_pylist()
    assert {(r["delivery_no"], r["header"]) for r in found} == {(7, "id,note,text")}
    assert [r["line_no"] for r in found] == list(range(1, 20_002))
    want = [r for r in csv.reader(io.StringIO("\n".join(lines).replace("\r\n", "\n"), newline="\n"))]
    assert [next(csv.reader(io.StringIO(r["record"], newline="\n"))) for r in found[:-1]] == want
    assert found[-1]["record"] == '\x01last,"open\n'
