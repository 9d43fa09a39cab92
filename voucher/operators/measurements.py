"""Measurements in attribute texts: numbers with or without a unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.text import WHITESPACE, strip_ws
from voucher.operators.ordering import discrete_percentiles

# ASCII digits with an optional fraction, then optionally a unit of ASCII letters.
MEASUREMENT = rf"^([0-9]+(?:\.[0-9]+)?)[{WHITESPACE}]*[A-Za-z]*$"


def measured_number(text: Column) -> Column:
    """The number of a measurement such as ``12.5 mm``; null for any other text."""
    return F.regexp_extract(strip_ws(text), MEASUREMENT, 1).try_cast("double")


def catalogue_measurements(catalogue: DataFrame) -> DataFrame:
    """One row per attribute of a record that holds a measurement, in list order."""
    elements = catalogue.select("specimen_id", "species", F.posexplode("attributes").alias("pos", "e"))
    return elements.select(
        "specimen_id", "species", "pos", "e.attribute_type", "e.attribute_value", measured_number(F.col("e.attribute_value")).alias("number")
    ).where("attribute_type is not null and number is not null")


def value_outliers(catalogue: DataFrame, uploads: DataFrame, factor: int = 10) -> DataFrame:
    """Measurements more than ``factor`` times outside their type's usual range.

    The usual range runs from the 5th to the 95th percentile of all of the
    type's measurements, in the catalogue and in the uploads together.
    """
    stored = catalogue_measurements(catalogue).select(
        F.lit("catalogue").alias("source"), F.col("specimen_id").alias("record_id"), "pos", "attribute_type", "attribute_value", "number"
    )
    sent = uploads.dropDuplicates(["upload_id"]).select(
        F.lit("upload").alias("source"), F.col("upload_id").cast("string").alias("record_id"), F.lit(0).alias("pos"),
        "attribute_type", "attribute_value", measured_number(F.col("attribute_value")).alias("number"),
    ).where("attribute_type is not null and number is not null")
    values = stored.unionByName(sent)
    usual = discrete_percentiles(values, ["attribute_type"], "number", {"usual_low": 5, "usual_high": 95})
    far = (F.col("number") < F.col("usual_low") / factor) | (F.col("number") > F.col("usual_high") * factor)
    return values.join(usual, "attribute_type").where(far).select(
        "source", "record_id", "pos", "attribute_type", "attribute_value", "number", "usual_low", "usual_high"
    )


def species_measurements(catalogue: DataFrame) -> DataFrame:
    """Range, mean and median of each species' measurements per attribute type."""
    values = catalogue_measurements(catalogue).where("species is not null")
    keys = ["species", "attribute_type"]
    summary = values.groupBy(*keys, "specimen_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("low"), F.max("number").alias("high"), F.sum("number").alias("sum")
    ).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("n").alias("n_values"), F.min("low").alias("min_value"),
        (F.sum("sum") / F.sum("n")).alias("mean_value"), F.max("high").alias("max_value"),
    )
    return summary.join(discrete_percentiles(values, keys, "number", {"median_value": 50}), keys)
