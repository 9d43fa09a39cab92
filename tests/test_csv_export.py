"""The CSV reader on files made up for the tests: wide, blank, repeated and unknown columns."""

import csv
import io
import random
import tempfile

from voucher.sources.csv_export import read_export_csv


def read(spark, text, **options):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/made_up.csv", "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return read_export_csv(spark, f"{folder}/made_up.csv", **options).orderBy("line_no").collect()


def others(row):
    return {(c.column_no, c.column_name): c.value for c in row.other_cells}


def test_record_id_after_seventy_columns(spark):
    names = [f"extra{i}" for i in range(1, 71)]
    row, = read(spark, ",".join([*names, "collection_object_id", "guid"]) + "\n" + ",".join(str(i) for i in range(1, 73)) + "\n")
    assert (row.collection_object_id, row.guid, row.trailing_cells, row.export_file) == ("71", "72", None, "made_up.csv")
    assert others(row) == {(i, f"extra{i}"): str(i) for i in range(1, 71)}


def test_eighty_cells_under_a_short_header(spark):
    row, = read(spark, "collection_object_id,guid\n" + ",".join(str(i) for i in range(80)))
    assert row.trailing_cells == ",".join(str(i) for i in range(2, 80))


def test_blank_repeated_and_unknown_names(spark):
    rows = read(spark, "\ufeffcollection_object_id,,guid,habitat,guid\r\n1,a,b,c,d\r\n\r\n2,,x\r\n3,,,,,\r\n")
    assert [(r.line_no, r.collection_object_id, r.guid, r.trailing_cells) for r in rows] == [(1, "1", "d", None), (2, "2", None, None), (3, "3", None, "")]
    assert others(rows[0]) == {(2, ""): "a", (3, "guid"): "b", (4, "habitat"): "c"}
    assert others(rows[1]) == {(2, ""): None, (3, "guid"): "x", (4, "habitat"): None}


def test_quotes_line_breaks_and_backslashes(spark):
    rows = read(spark, 'collection_object_id,remarks,species\n1,"a ""b"", c\nd\\",""\n2,\x01b \\,"x"\n')
    assert [(r.remarks, r.species) for r in rows] == [('a "b", c\nd\\', ""), ("\x01b \\", "x")]


def test_one_column(spark):
    rows = read(spark, 'collection_object_id\n1\n"a,b"\n')
    assert [r.collection_object_id for r in rows] == ["1", "a,b"]


def test_a_file_read_in_many_blocks_gives_the_records_of_the_csv_module(spark):
    rng = random.Random(6)
    parts = ["moth", ",", "\n", '"', "\r\n", "é", "\n\n", " ", '""', "\\"]
    rows = [[str(i), *("".join(rng.choices(parts, k=rng.choice([0, 1, 3, 40]))) for _ in range(2))] for i in range(300)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n", quoting=csv.QUOTE_ALL).writerows([["collection_object_id", "remarks", "species"], *rows])
    text = out.getvalue().replace('\r\n"7"', '\r\n\r\n"7"') + 'odd,unquoted,5" nail\nlast,,""'
    for size in (150, 1000, 10**6):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        try:
            found = read(spark, text)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert [[r.collection_object_id, r.remarks, r.species] for r in found] == [*rows, ["odd", "unquoted", '5" nail'], ["last", None, ""]]
        assert [r.line_no for r in found] == list(range(1, 303))
