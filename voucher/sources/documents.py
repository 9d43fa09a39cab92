"""Catalogue records as the JSON documents a search index bulk-loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_FIELDS = (
    "guid", "guid_prefix", "scientific_name", "species", "dec_lat", "dec_long", "began_date",
    "spec_locality", "relatedcatalogeditems", "collectors", "othercatalognumbers", "remarks",
)


def _json_string(text: Column) -> Column:
    quoted = F.to_json(F.array(text))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def search_documents(catalogue: DataFrame) -> DataFrame:
    """(specimen_id, document): the record id and its JSON source document.

    Text fields are kept as text, the point as {lat, lon} when present and the
    collecting instant as ISO-8601 UTC.  The attribute and part lists are put
    in as the export wrote them, with every key of their elements.
    """
    point = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    fields = F.to_json(F.struct(
        *[F.col(c) for c in SOURCE_FIELDS],
        point.alias("coordinates"),
        F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("began_ts").cast("timestamp_ntz")),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("began_ts"),
    ))
    members = F.array(
        F.when(fields != "{}", F.substring(fields, F.lit(2), F.length(fields) - 2)),
        *[F.concat(F.lit(f'"{c}":'), F.col(c)) for c in ("attributedetail", "partdetail")],
    )
    return catalogue.select("specimen_id", F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"))


def record_documents(columns: DataFrame) -> DataFrame:
    """(specimen_id, document) from one row per record and column (column_no, column_name, value, kind).

    JSON cells are put in as written.  A blank or repeated column name is
    followed by ``#`` and the column's number, so that none hides another.
    """
    cell = F.struct("column_no", "column_name", F.when(F.col("kind") == "string", _json_string(F.col("value"))).otherwise(F.col("value")).alias("json"))
    records = columns.groupBy("specimen_id").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    names = F.col("cells.column_name")

    def member(c: Column, i: Column) -> Column:
        unclear = (c["column_name"] == "") | F.array_contains(F.slice(names, 1, i), c["column_name"])
        name = F.when(unclear, F.concat(c["column_name"], F.lit("#"), c["column_no"])).otherwise(c["column_name"])
        return F.concat(_json_string(name), F.lit(":"), c["json"])

    return records.select("specimen_id", F.concat(F.lit("{"), F.array_join(F.transform("cells", member), ","), F.lit("}")).alias("document"))


def write_documents(documents: DataFrame, path: str) -> None:
    """One JSON line per document in a new folder, files sized by the write's partitions."""
    documents.select(
        F.concat(F.lit('{"_id":'), _json_string(F.col("specimen_id")), F.lit(',"_source":'), F.col("document"), F.lit("}"))
    ).write.text(path)
