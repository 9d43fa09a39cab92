"""Catalogue searches: term, wildcard, same-element, part, date, box, words.

Every search is a filter over catalogue records; nested conditions use
``exists`` over the record's own typed lists, so a record is tested once and
no join or shuffle is needed.  Pages take the first records in catalogue-id
order with a distributed top-k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.functions.dates import utc_instant
from voucher.functions.text import python_words, words
from voucher.functions.wildcard import matches_wildcard
from voucher.operators.ordering import guid_order, top_ranked

PAGE_SIZE = 100
RESULT_FIELDS = ("guid", "species", "relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def term_matches(value: Column, term: str) -> Column:
    """Exact, case-sensitive, untrimmed equality (null never matches)."""
    return value == F.lit(term)


def filter_term(catalogue: DataFrame, attribute_type: str) -> DataFrame:
    """One row per specimen attribute element whose type equals the term."""
    elements = catalogue.select("specimen_id", F.posexplode("attributes").alias("pos", "e"))
    return elements.where(term_matches(F.col("e.attribute_type"), attribute_type)).select(
        "specimen_id", F.col("pos").cast("int").alias("pos"), F.col("e.attribute_value").alias("attribute_value")
    )


def filter_wildcard(df: DataFrame, col: str, text: str) -> DataFrame:
    """Records whose ``col`` fits the wrapped wildcard text ``*text*``."""
    return df.where(matches_wildcard(F.col(col), text))


def attribute_matches(attribute_type: str, attribute_value: str, attrs: str = "attributes") -> Column:
    """One single element has the exact type and a value fitting the wildcard."""
    return _true(
        F.exists(
            F.col(attrs),
            lambda e: term_matches(e["attribute_type"], attribute_type) & matches_wildcard(e["attribute_value"], attribute_value),
        )
    )


def filter_nested(catalogue: DataFrame, attribute_type: str, attribute_value: str) -> DataFrame:
    """Records having one attribute element meeting both conditions at once."""
    return catalogue.where(attribute_matches(attribute_type, attribute_value))


def name_and_attribute_matches(scientific_name: str | None, attribute_type: str, attribute_value: str) -> Column:
    cond = attribute_matches(attribute_type, attribute_value)
    if scientific_name is not None:
        cond = cond & _true(matches_wildcard(F.col("scientific_name"), scientific_name))
    return cond


def first_by_guid(df: DataFrame, limit: int = PAGE_SIZE, offset: int = 0) -> DataFrame:
    """Records at positions offset+1 .. offset+limit in catalogue-id order, with rank."""
    return top_ranked(df, guid_order(), limit, offset)


def search_page(
    catalogue: DataFrame,
    attribute_type: str,
    attribute_value: str,
    scientific_name: str | None = None,
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """The attribute search's result page.

    Matches are ordered by guid, the first ``limit`` are taken, and records
    that do not fit the result shape are then dropped without refilling, so
    ranks can have gaps.  A name of None searches attributes only; an empty
    name still requires a non-null scientific name.
    """
    matches = catalogue.where(name_and_attribute_matches(scientific_name, attribute_type, attribute_value))
    page = first_by_guid(matches, limit, offset)
    return page.where(F.col("decode_error").isNull())


def page_columns(page: DataFrame) -> DataFrame:
    return page.select("rank", "specimen_id", *RESULT_FIELDS)


def lookup_specimens(catalogue: DataFrame, guids: Sequence[str] | None = None, guid_prefix: str | None = None) -> DataFrame:
    """Records whose guid is one of ``guids`` or whose guid_prefix equals ``guid_prefix``."""
    cond = F.lit(False)
    if guids:
        cond = cond | F.col("guid").isin(list(guids))
    if guid_prefix is not None:
        cond = cond | (F.col("guid_prefix") == F.lit(guid_prefix))
    return catalogue.where(_true(cond))


def parts_matching(part_name: str, attribute_type: str, attribute_value: str) -> Column:
    """Number of parts with the name and one same-part attribute matching."""
    return F.size(
        F.filter(
            F.coalesce(F.col("parts"), F.array()),
            lambda p: term_matches(p["part_name"], part_name)
            & _true(
                F.exists(
                    p["part_attributes"],
                    lambda e: term_matches(e["attribute_type"], attribute_type)
                    & matches_wildcard(e["attribute_value"], attribute_value),
                )
            ),
        )
    )


def search_by_part(catalogue: DataFrame, part_name: str, attribute_type: str, attribute_value: str) -> DataFrame:
    """Records with a named part having one matching attribute, and how many parts qualify."""
    counted = catalogue.select("*", parts_matching(part_name, attribute_type, attribute_value).cast("int").alias("n_parts_matching"))
    return counted.where(F.col("n_parts_matching") > 0)


def in_date_range(start: str | None, end: str | None) -> Column:
    """start <= began_ts < end; a null began_ts never qualifies."""
    cond = F.col("began_ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("began_ts") >= utc_instant(start))
    if end is not None:
        cond = cond & (F.col("began_ts") < utc_instant(end))
    return cond


def filter_date_range(catalogue: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return catalogue.where(in_date_range(start, end))


def in_bounding_box(south: float, west: float, north: float, east: float) -> Column:
    """Point inside the box, edges included; west > east crosses the antimeridian."""
    lat, lon = F.col("lat"), F.col("lon")
    cond = lat.isNotNull() & lon.isNotNull() & lat.between(south, north)
    if west <= east:
        return cond & lon.between(west, east)
    return cond & ((lon >= west) | (lon <= east))


def filter_bounding_box(catalogue: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    return catalogue.where(in_bounding_box(south, west, north, east))


def words_match(text_col: Column, text: str, operator: str = "or") -> Column:
    """Case-insensitive word match: any word (or) or all words (and) of ``text``."""
    wanted = python_words(text)
    if not wanted:
        return F.lit(False)
    have = words(text_col)
    query = F.array(*[F.lit(w) for w in dict.fromkeys(wanted)])
    if operator == "or":
        return _true(F.arrays_overlap(have, query))
    if operator == "and":
        return _true(F.forall(query, lambda w: F.array_contains(have, w)))
    raise ValueError("operator must be 'or' or 'and'")


def match_text(df: DataFrame, col: str, text: str, operator: str = "or") -> DataFrame:
    return df.where(words_match(F.col(col), text, operator))


def attribute_words_match(attribute_type: str, text: str, operator: str = "and") -> Column:
    """One element of the exact type whose value matches the words of ``text``."""
    return _true(
        F.exists(
            F.col("attributes"),
            lambda e: term_matches(e["attribute_type"], attribute_type) & words_match(e["attribute_value"], text, operator),
        )
    )


def combined_filter(
    catalogue: DataFrame,
    attribute_type: str | None = None,
    attribute_value: str | None = None,
    part_name: str | None = None,
    guid_prefix: str | None = None,
    start: str | None = None,
    end: str | None = None,
    georeferenced: bool = False,
) -> DataFrame:
    """All given conditions together, every match, no page limit."""
    cond = F.lit(True)
    if attribute_type is not None:
        cond = cond & attribute_matches(attribute_type, attribute_value or "")
    if part_name is not None:
        cond = cond & _true(F.exists(F.col("parts"), lambda p: term_matches(p["part_name"], part_name)))
    if guid_prefix is not None:
        cond = cond & _true(F.col("guid_prefix") == F.lit(guid_prefix))
    if start is not None or end is not None:
        cond = cond & in_date_range(start, end)
    if georeferenced:
        cond = cond & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return catalogue.where(cond)


def ranked_text_search(catalogue: DataFrame, text: str, limit: int = PAGE_SIZE) -> DataFrame:
    """The records that best match the words of ``text`` anywhere in their names, links and attribute values.

    Rare words count more, repeated ones ever less, and words in long records
    less than in short ones (BM25 with k1 = 1.2 and b = 0.75).
    """
    query = list(dict.fromkeys(python_words(text)))
    values = F.concat(
        F.array("scientific_name", "relatedcatalogeditems"),
        *[F.coalesce(c, F.array().cast("array<string>")) for c in (
            F.col("attributes.attribute_value"),
            F.flatten(F.transform("parts", lambda p: F.coalesce(p["part_attributes"]["attribute_value"], F.array().cast("array<string>")))),
        )],
    )
    found = catalogue.select("specimen_id", "guid", F.flatten(F.transform(F.array_compact(values), words)).alias("words")).select(
        "specimen_id", "guid", F.size("words").alias("length"),
        *[F.size(F.filter("words", lambda x: x == w)).alias(f"f{i}") for i, w in enumerate(query)],
    )
    stats = found.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col(f"f{i}") > 0) for i in range(len(query))]).first()
    n, mean, *having = stats
    score = F.lit(0.0)
    for i, k in enumerate(having):
        f = F.col(f"f{i}")
        score = score + F.when(f > 0, math.log(1 + (n - k + 0.5) / (k + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * F.col("length") / (mean or 1.0)))).otherwise(0.0)
    hits = found.where(sum((F.col(f"f{i}") for i in range(len(query))), F.lit(0)) > 0)
    scored = hits.select("specimen_id", "guid", F.round(score, 6).alias("score"))
    return top_ranked(scored, [F.col("score").desc(), *guid_order()], limit).select("rank", "specimen_id", "guid", "score")
