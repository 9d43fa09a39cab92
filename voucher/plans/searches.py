"""Search, facet and result-table jobs over the current catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucher.operators import facets, results, search
from voucher.operators.ordering import global_rank, guid_order
from voucher.plans.common import built_once, catalogue, start
from voucher.sources.tables import collections

SEX = "sex"


def attribute_type_facet(spark: SparkSession, root: str) -> DataFrame:
    """Attribute types with their counts, computed once per session and reused, as the search form lists them."""
    return built_once(start(spark), root, "attribute-types", lambda: facets.attribute_type_facet(catalogue(spark, root)))


def attribute_value_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.attribute_value_facet(catalogue(spark, root), min_count=20, size=100_000)


def attribute_value_facet_by_type(spark: SparkSession, root: str) -> DataFrame:
    return facets.attribute_value_facet_by_type(catalogue(spark, root), per_type=10)


def part_name_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.part_name_facet(catalogue(spark, root))


def part_attribute_type_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.part_attribute_type_facet(catalogue(spark, root))


def collection_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.collection_facet(catalogue(spark, root), collections(start(spark), root))


def scientific_name_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.scientific_name_facet(catalogue(spark, root), size=100)


def began_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    return facets.began_year_histogram(catalogue(spark, root))


def geo_grid_facet(spark: SparkSession, root: str) -> DataFrame:
    return facets.geo_grid_facet(catalogue(spark, root))


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return facets.collection_summary(catalogue(spark, root), collections(start(spark), root))


def lookup_specimens(spark: SparkSession, root: str) -> DataFrame:
    found = search.lookup_specimens(catalogue(spark, root), guids=["ZQM:Mamm:1", "ZQM:Mamm:2", "HVX:Bird:7"], guid_prefix="ZQM:Para")
    return found.select("specimen_id", "guid", "guid_prefix")


def search_by_part(spark: SparkSession, root: str) -> DataFrame:
    found = search.search_by_part(catalogue(spark, root), "tissue (frozen)", "preservation", "frozen")
    return found.select("specimen_id", "guid", "n_parts_matching")


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    found = search.filter_date_range(catalogue(spark, root), "1990-01-01T00:00:00Z", "2000-01-01T00:00:00Z")
    return found.select("specimen_id", "guid", "began_ts")


def filter_bounding_box(spark: SparkSession, root: str) -> DataFrame:
    found = search.filter_bounding_box(catalogue(spark, root), south=-10, west=160, north=45, east=-165)
    return found.select("specimen_id", "lat", "lon")


def match_scientific_name(spark: SparkSession, root: str) -> DataFrame:
    found = search.match_text(catalogue(spark, root), "scientific_name", "CF mys", operator="or")
    return found.select("specimen_id", "scientific_name")


def match_related_items(spark: SparkSession, root: str) -> DataFrame:
    found = search.match_text(catalogue(spark, root), "relatedcatalogeditems", "Parasite OF", operator="and")
    return found.select("specimen_id", "relatedcatalogeditems")


def match_attribute_value_words(spark: SparkSession, root: str) -> DataFrame:
    found = catalogue(spark, root).where(search.attribute_words_match("reproductive data", "Pregnant embryos", "and"))
    return found.select("specimen_id", "guid")


def combined_specimen_filter(spark: SparkSession, root: str) -> DataFrame:
    found = search.combined_filter(
        catalogue(spark, root), attribute_type=SEX, attribute_value="female", part_name="skin", guid_prefix="ZQM:Mamm",
        start="1950-01-01T00:00:00Z", end="2000-01-01T00:00:00Z", georeferenced=True,
    )
    return found.select("specimen_id", "guid", "began_ts", "lat", "lon")


def filter_term(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_term(catalogue(spark, root), SEX)


def filter_wildcard(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_wildcard(catalogue(spark, root), "scientific_name", "mys?").select("specimen_id", "scientific_name")


def filter_nested(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_nested(catalogue(spark, root), SEX, "male").select("specimen_id", "guid")


def search_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    return search.page_columns(search.search_page(catalogue(spark, root), SEX, "male"))


def search_by_name_and_attribute(spark: SparkSession, root: str) -> DataFrame:
    return search.page_columns(search.search_page(catalogue(spark, root), SEX, "male", scientific_name="mys"))


def first_by_guid(spark: SparkSession, root: str) -> DataFrame:
    return search.first_by_guid(catalogue(spark, root), limit=100, offset=0).select("rank", "specimen_id", "guid")


def result_count(spark: SparkSession, root: str) -> DataFrame:
    return results.result_count(search.search_page(catalogue(spark, root), SEX, "male"))


def attribute_search_page(spark: SparkSession, root: str) -> DataFrame:
    """One form submission: blank name, type 'sex', value 'f?m*e'; summary rows and count."""
    page = search.search_page(catalogue(spark, root), SEX, "f?m*e", scientific_name="")
    summary = results.specimen_summary(page, results.BASE_URL)
    ranked = summary.join(page.select("specimen_id", "rank"), "specimen_id")
    # The page holds at most 100 rows, so the count over the whole page is one small task.
    n_results = F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint")
    return ranked.select("rank", "specimen_id", "label", "record_url", "locality", "coordinates", "related", n_results.alias("n_results"))


def paged_search_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of type 'age class' with any value, 100 per page, decode drop per page."""
    matches = search.filter_nested(catalogue(spark, root), "age class", "")
    ranked = global_rank(matches.select("specimen_id", "guid", "decode_error"), guid_order())
    kept = ranked.where(F.col("decode_error").isNull())
    return kept.select(
        (F.floor((F.col("rank") - 1) / 100) + 1).cast("int").alias("page_no"), "rank", "specimen_id", "guid"
    )


def decode_results(spark: SparkSession, root: str) -> DataFrame:
    return results.decode_results(catalogue(spark, root))


def decode_failures(spark: SparkSession, root: str) -> DataFrame:
    return results.decode_failures(catalogue(spark, root))


def decode_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return results.decode_failure_summary(results.decode_failures(catalogue(spark, root)))


def specimen_summary(spark: SparkSession, root: str) -> DataFrame:
    return results.specimen_summary(results.decodable(catalogue(spark, root)))


def attribute_details(spark: SparkSession, root: str) -> DataFrame:
    return results.attribute_details(results.decodable(catalogue(spark, root)))


def part_details(spark: SparkSession, root: str) -> DataFrame:
    return results.part_details(results.decodable(catalogue(spark, root)))


def part_attribute_details(spark: SparkSession, root: str) -> DataFrame:
    return results.part_attribute_details(results.decodable(catalogue(spark, root)))

