"""The catalogue in the terms that biodiversity networks collect (Darwin Core)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.dates import is_full_date
from voucher.functions.text import strip_ws


def _joined(texts: Column) -> Column:
    """The texts that are neither null nor blank, in order, or null if none is left."""
    kept = F.filter(texts, lambda t: F.coalesce(strip_ws(t) != "", F.lit(False)))
    return F.when(F.size(kept) > 0, F.array_join(kept, " | "))


def published_records(catalogue: DataFrame) -> DataFrame:
    """One record per guid, the last in load order; those without a guid can't be published."""
    columns = ["guid_prefix", "scientific_name", "lat", "lon", "began_date", "began_ts", "collectors", "spec_locality", "relatedcatalogeditems", "parts", "attributes"]
    last = F.max_by(F.struct(columns), F.struct("exported_at", "export_file", "line_no"))
    return catalogue.where(strip_ws(F.col("guid")) != "").groupBy("guid").agg(last.alias("r")).select("guid", "r.*")


def occurrences(records: DataFrame, collections: DataFrame) -> DataFrame:
    """One occurrence per published record.

    A date never says more than was recorded: 1998 stays 1998.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("began_ts") / 86_400_000_000).cast("int")).cast("string")
    written = F.col("began_date").rlike("^[0-9]{4}-") | ~is_full_date(F.col("began_date"))
    institutions = collections.select("guid_prefix", F.col("institution_code").alias("institutionCode"))
    return records.join(institutions, "guid_prefix", "left").select(
        F.col("guid").alias("occurrenceID"), F.lit("PreservedSpecimen").alias("basisOfRecord"), "institutionCode", F.col("guid_prefix").alias("collectionCode"),
        F.substring_index("guid", ":", -1).alias("catalogNumber"), F.col("scientific_name").alias("scientificName"),
        F.col("lat").alias("decimalLatitude"), F.col("lon").alias("decimalLongitude"), F.when(written, F.col("began_date")).otherwise(day).alias("eventDate"),
        _joined(F.transform(F.split("collectors", ";"), strip_ws)).alias("recordedBy"), F.col("spec_locality").alias("locality"),
        _joined(F.col("parts.part_name")).alias("preparations"), F.col("relatedcatalogeditems").alias("associatedOccurrences"),
    )


def measurements(records: DataFrame) -> DataFrame:
    """One row per specimen attribute of the published records."""
    return records.select("guid", F.inline("attributes")).select(
        F.col("guid").alias("occurrenceID"), F.col("attribute_type").alias("measurementType"), F.col("attribute_value").alias("measurementValue"),
        F.col("attribute_date").alias("measurementDeterminedDate"), F.col("attribute_remark").alias("measurementRemarks"),
    )
