"""What users probably meant by search texts that match nothing.

A suggestion is an existing value or name of which some part differs from the
typed text by at most two edits.  Of a text cut into one piece more than the
edits allowed, at least one piece is in that part unchanged, so texts meet only
values that hold one of their pieces, and just the text on both sides of the
piece is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.text import strip_ws
from voucher.functions.wildcard import is_plain_text, wildcard_to_like_column
from voucher.operators.requests import distinct_requests, matching_values

MOST_EDITS, LONGEST_PIECE = 2, 4
TYPED = ["field", "attribute_type", "typed_text"]


def typed_texts(requests: DataFrame) -> DataFrame:
    """Each non-blank text once: field ``value`` with its attribute type, or ``name`` with type ''."""
    requests = distinct_requests(requests)
    values = requests.select(F.lit("value").alias("field"), "attribute_type", F.col("attribute_value").alias("typed_text"))
    names = requests.select(F.lit("name").alias("field"), F.lit("").alias("attribute_type"), F.col("scientific_name").alias("typed_text"))
    return values.union(names).where(strip_ws(F.col("typed_text")) != "").distinct()


def existing_texts(catalogue: DataFrame) -> DataFrame:
    """Attribute values per type, with their elements, and scientific names, with their records."""
    elements = catalogue.select(F.inline("attributes")).where("attribute_type is not null and attribute_value is not null")
    values = elements.select(F.lit("value").alias("field"), F.col("attribute_type").alias("suggested_type"), F.col("attribute_value").alias("suggested_text"))
    names = catalogue.where("scientific_name is not null").select(F.lit("name"), F.lit(""), "scientific_name")
    return values.union(names).groupBy("field", "suggested_type", "suggested_text").agg(F.count(F.lit(1)).alias("n_found"))


def texts_in_vain(typed: DataFrame, existing: DataFrame) -> DataFrame:
    """Typed texts that, as wildcard searches, match no existing text of their field and exact type."""
    def kind(type_column: str) -> Column:
        return F.concat("field", F.lit(":"), type_column)

    patterns = typed.select(kind("attribute_type").alias("attribute_type"), F.col("typed_text").alias("pattern_text"))
    patterns = patterns.select("*", is_plain_text(F.col("pattern_text")).alias("plain"), wildcard_to_like_column(F.col("pattern_text")).alias("like_pattern"))
    values = existing.select(kind("suggested_type").alias("attribute_type"), F.col("suggested_text").alias("attribute_value"))
    found = matching_values(values, patterns).select(F.col("attribute_type").alias("kind"), F.col("pattern_text").alias("typed_text"))
    return typed.withColumn("kind", kind("attribute_type")).join(found, ["kind", "typed_text"], "left_anti").select(TYPED)


def allowed_edits(text: Column) -> Column:
    """None for up to two characters, one for up to five, else two."""
    return F.when(F.length(text) <= 2, 0).when(F.length(text) <= 5, 1).otherwise(MOST_EDITS)


def fewest_edits(text: Column, stretch) -> Column:
    """Edits from ``text`` to the nearest of the stretches whose lengths differ by at most the edits allowed.

    ``stretch`` gives the stretch of a length, or null where the value is too short.
    """
    lengths = [F.length(text) + d for d in range(-MOST_EDITS, MOST_EDITS + 1)]
    return F.least(*[F.when(n >= 0, F.levenshtein(text, stretch(n))) for n in lengths])


def suggest_terms(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """For each text searched in vain, the existing text that takes the fewest edits, if few enough.

    Ties go to the text found most often, then by text and type.  Case and
    surrounding white space don't count; wildcards are ordinary characters.
    """
    existing = existing_texts(catalogue)
    existing = existing.select("*", strip_ws(F.lower("suggested_type")).alias("type_key"), F.lower("suggested_text").alias("text")).withColumn(
        "text_id", F.xxhash64("field", "suggested_type", "suggested_text")
    )
    vain = texts_in_vain(typed_texts(requests), existing)
    vain = vain.select("*", strip_ws(F.lower("attribute_type")).alias("type_key"), strip_ws(F.lower("typed_text")).alias("wanted"))
    vain = vain.withColumn("allowed", allowed_edits(F.col("wanted")))

    def piece(j: Column) -> Column:
        start, end = (F.floor(x * F.length("wanted") / (F.col("allowed") + 1)).cast("int") for x in (j, j + 1))
        return F.struct(start.alias("before"), F.substring(F.col("wanted"), start + 1, F.least(end - start, F.lit(LONGEST_PIECE))).alias("piece"))

    pieces = vain.select("*", F.inline(F.transform(F.sequence(F.lit(0), "allowed"), piece)))

    def at_place(i: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_PIECE), F.length("text") - i + 1)),
            lambda n: F.struct(i.alias("place"), F.substring(F.col("text"), i, n).alias("piece")),
        )

    places = existing.where("text != ''").select(
        "field", "type_key", "text_id", F.inline(F.flatten(F.transform(F.sequence(F.lit(1), F.length("text")), at_place)))
    )
    met = places.join(pieces, ["field", "type_key", "piece"]).join(existing, ["field", "type_key", "text_id"])
    met = met.where(F.substring(F.col("text"), F.col("place"), F.length("piece")) == F.col("piece"))

    text, place, after = F.col("text"), F.col("place"), F.col("place") + F.length("piece")
    before = fewest_edits(F.substring(F.col("wanted"), F.lit(1), F.col("before")), lambda n: F.when(n < place, F.substring(text, place - n, n)))
    rest = F.substring(F.col("wanted"), F.col("before") + F.length("piece") + 1, F.length("wanted"))
    behind = fewest_edits(rest, lambda n: F.when(after + n <= F.length(text) + 1, F.substring(text, after, n)))
    near = met.withColumn("edits", before + behind).where("edits <= allowed")
    best = F.min(F.struct("edits", (-F.col("n_found")).alias("n"), "suggested_text", "suggested_type"))
    return near.groupBy(TYPED).agg(best.alias("s")).select(
        *TYPED, "s.suggested_type", "s.suggested_text", F.col("s.edits").cast("int").alias("edits"), (-F.col("s.n")).alias("n_found")
    )
