"""The streamed facet on lines made up for the test."""

import tempfile
from datetime import datetime

from voucher.operators import facets, load
from voucher.sources import catalogue_store as store
from voucher.streaming import export_stream


def test_types_keep_their_written_text_and_replaced_records_stop_counting(spark):
    cells = {c: None for c in load.CELL_COLUMNS}
    schema = "export_file string, line_no long, trailing_cells string, " + ", ".join(f"{c} string" for c in cells)

    def line(name, number, sid, *types):
        listed = ", ".join('{"attribute_type": %s, "attribute_value": "x"}' % t for t in types)
        return tuple(({"export_file": name, "line_no": number, "trailing_cells": None} | cells | {"collection_object_id": sid, "attributedetail": f"[{listed}]"}).values())

    first = [line("a", 1, "1", "1.50", '"sex"', "[1, 2]"), line("a", 2, "2", '"sex"', "true")]
    second = [line("b", 1, "2", '"age"', "1.50"), line("b", 2, "3", '"sex"')]
    files = spark.createDataFrame([("a", datetime(2024, 1, 1)), ("b", datetime(2024, 2, 1))], "export_file string, exported_at timestamp")
    arrived, root = tempfile.mkdtemp(prefix="arrived-"), tempfile.mkdtemp(prefix="stream-")
    for lines in (first, second):
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(arrived)
        export_stream.run_export_stream(spark, arrived, files, root)
    want = facets.attribute_type_facet(load.build_catalogue(spark.createDataFrame(first + second, schema), files))
    found = {tuple(r) for r in export_stream.streamed_facet(spark, root).collect()}
    assert found == {tuple(r) for r in want.collect()} and {r[0]: r[1] for r in found} == {"1.50": 2, "[1, 2]": 1, "sex": 2, "age": 1}


def test_waiting_files_share_a_batch_and_a_late_file_replaces_nothing_newer(spark):
    cells = {c: None for c in load.CELL_COLUMNS}
    schema = "export_file string, line_no long, trailing_cells string, " + ", ".join(f"{c} string" for c in cells)
    files = spark.createDataFrame([(n, datetime(2024, m, 1)) for m, n in enumerate("abcd", 1)], "export_file string, exported_at timestamp")
    arrived, root = tempfile.mkdtemp(prefix="arrived-"), tempfile.mkdtemp(prefix="stream-")
    for names in ("bdc", "a"):
        for name in names:
            row = {"export_file": name, "line_no": 1, "trailing_cells": None} | cells | {"collection_object_id": "1", "species": name, "attributedetail": f'[{{"attribute_type": "{name}", "attribute_value": "x"}}]'}
            spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("append").parquet(arrived)
        export_stream.run_export_stream(spark, arrived, files, root)
    assert [r.species for r in export_stream.streamed_catalogue(spark, root).collect()] == ["d"]
    assert [tuple(r)[:2] for r in export_stream.streamed_facet(spark, root).collect()] == [("d", 1)]
    assert store.committed_state(spark, f"{root}/catalogue")[0] == 2


def test_a_run_checks_lines_once_and_quarantines_a_repeated_line_once(spark, monkeypatch):
    cells = {c: None for c in load.CELL_COLUMNS}
    schema = "export_file string, line_no long, trailing_cells string, " + ", ".join(f"{c} string" for c in cells)

    def line(number, **given):
        return tuple(({"export_file": "a", "line_no": number, "trailing_cells": None} | cells | given).values())

    # The bad dates are made up for the test.
    bad = line(1, collection_object_id="1", began_date=" soon ", attributedetail="[1]")
    later = line(3, collection_object_id="3", began_date="later")
    files = spark.createDataFrame([("a", datetime(2024, 1, 1))], "export_file string, exported_at timestamp")
    arrived, root = tempfile.mkdtemp(prefix="arrived-"), tempfile.mkdtemp(prefix="stream-")
    checks = []
    monkeypatch.setattr(export_stream, "prepare_lines", lambda *a, **b: checks.append(1) or load.prepare_lines(*a, **b))
    for lines in ([bad, bad, line(2, collection_object_id="2")], [bad, later]):
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(arrived)
        export_stream.run_export_stream(spark, arrived, files, root)
    assert len(checks) == 2
    want = [(1, "bad_date", " soon ", "[1]"), (3, "bad_date", "later", None)]
    columns = ["line_no", "reject_reason", "began_date", "attributedetail"]
    assert sorted(map(tuple, export_stream.streamed_quarantine(spark, root).select(*columns).collect())) == want
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/catalogue/quarantine")
    assert sorted(map(tuple, written.select(*columns).collect())) == want
    assert [r.specimen_id for r in export_stream.streamed_catalogue(spark, root).collect()] == ["2"]
