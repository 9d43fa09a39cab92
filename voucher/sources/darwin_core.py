"""Writing a Darwin Core Archive: text tables and the descriptor that names their columns."""

from __future__ import annotations

from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame, SparkSession

TERMS = "http://rs.tdwg.org/dwc/terms/"
# Lines end in LF; cells with commas, quotes or line breaks are quoted, quotes doubled.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _table(element: str, row_type: str, key: str, files: list[str], columns: list[str]) -> str:
    places = "".join(f"<location>{f}</location>" for f in files)
    fields = "".join(f'<field index="{i}" term={quoteattr(TERMS + c)}/>' for i, c in enumerate(columns))
    form = 'encoding="UTF-8" fieldsTerminatedBy="," linesTerminatedBy="\\n" fieldsEnclosedBy="&quot;" ignoreHeaderLines="1"'
    return f'<{element} {form} rowType={quoteattr(TERMS + row_type)}><files>{places}</files><{key} index="0"/>{fields}</{element}>'


def write_archive(occurrences: DataFrame, measurements: DataFrame, out: str) -> None:
    """Write both tables as CSV files under the new folder ``out``, and ``meta.xml`` that describes them.

    Each task writes its own file, and the descriptor lists them all.  The
    first column of both tables is the occurrence's id.
    """
    spark, parts = occurrences.sparkSession, []
    for name, table, element, row_type, key in (
        ("occurrence", occurrences, "core", "Occurrence", "id"), ("measurement", measurements, "extension", "MeasurementOrFact", "coreid"),
    ):
        table.write.options(**CSV_FORMAT).csv(f"{out}/{name}")
        files = sorted(f"{name}/{f.rsplit('/', 1)[1]}" for f in spark.read.text(f"{out}/{name}").inputFiles())
        parts.append(_table(element, row_type, key, files, table.columns))
    _write_file(spark, f"{out}/meta.xml", f'<?xml version="1.0" encoding="UTF-8"?>\n<archive xmlns="http://rs.tdwg.org/dwc/text/">{"".join(parts)}</archive>\n')


def _write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file where Spark writes its tables, whatever the storage."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
