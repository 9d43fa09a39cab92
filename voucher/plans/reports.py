"""Delivery audits, search-log replays, sketches and record links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.functions.dates import utc_instant
from voucher.operators import audits, links, requests, sketches, suggestions
from voucher.operators.cleaning import distinct_lines, normalize_cells
from voucher.operators.load import CATALOGUE_COLUMNS, rejected_lines, upsert_winners
from voucher.plans.common import built_once, catalogue, prepared, raw_lines, start
from voucher.sources import tables
from voucher.sources.tables import LINE_KEY


def header_profile(spark: SparkSession, root: str) -> DataFrame:
    normalized = normalize_cells(distinct_lines(raw_lines(spark, root)))
    return audits.header_profile(tables.export_files(spark, root), normalized)


def load_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    rejects = rejected_lines(prepared(spark, root)).select(*LINE_KEY)
    return audits.load_report(tables.export_files(spark, root), raw_lines(spark, root), rejects, catalogue(spark, root))


def duplicate_id_audit(spark: SparkSession, root: str) -> DataFrame:
    rejects = rejected_lines(prepared(spark, root)).select(*LINE_KEY)
    return audits.duplicate_id_audit(distinct_lines(raw_lines(spark, root)), rejects)


def guid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.guid_conflicts(catalogue(spark, root))


def id_variant_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audits.id_variant_collisions(catalogue(spark, root))


def late_export_files(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_files(tables.export_files(start(spark), root))


def catalogue_as_of(spark: SparkSession, root: str, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The catalogue rebuilt from files exported strictly before ``as_of``."""
    files = tables.export_files(start(spark), root).where(F.col("exported_at") < utc_instant(as_of))
    kept = files.select("export_file").distinct()
    lines = prepared(spark, root).join(kept, "export_file", "left_semi")
    return upsert_winners(lines, files).select(*CATALOGUE_COLUMNS)


def suggest_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """For each text searched in vain, the existing value or name it was probably meant to be."""
    return suggestions.suggest_terms(catalogue(spark, root), tables.search_requests(spark, root))


def popular_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return requests.popular_search_terms(tables.search_requests(start(spark), root))


def search_matches(spark: SparkSession, root: str) -> DataFrame:
    """What every logged search matches, found once per session for all reports on the log."""
    return built_once(start(spark), root, "search-matches", lambda: requests.search_matches(catalogue(spark, root), tables.search_requests(spark, root)))


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    """The first page of every logged search, built once per session."""
    return built_once(start(spark), root, "search-pages", lambda: requests.search_pages(catalogue(spark, root), search_matches(spark, root)))


def batch_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.batch_search(search_pages(spark, root), tables.search_requests(spark, root))


def request_match_totals(spark: SparkSession, root: str) -> DataFrame:
    return requests.match_totals(search_matches(spark, root), search_pages(spark, root), tables.search_requests(spark, root))


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    return requests.zero_result_searches(request_match_totals(spark, root), tables.search_requests(spark, root))


def approx_distinct_values_per_type(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_values_per_type(catalogue(spark, root))


def approx_value_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_value_heavy_hitters(catalogue(spark, root))


def approx_attribute_type_facet(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_attribute_type_facet(catalogue(spark, root))


def related_item_links(spark: SparkSession, root: str) -> DataFrame:
    return links.related_item_links(catalogue(spark, root))


def related_specimen_groups(spark: SparkSession, root: str) -> DataFrame:
    cat = catalogue(spark, root).select("specimen_id", "guid", "relatedcatalogeditems")
    return links.related_specimen_groups(cat, links.related_item_links(cat))


def host_parasite_checklist(spark: SparkSession, root: str) -> DataFrame:
    """Parasite species per host species, from links between records and hosts named in attributes."""
    return links.host_parasite_checklist(catalogue(spark, root), related_item_links(spark, root))


def collection_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and catalogue field, how many records fill it."""
    return audits.field_coverage(catalogue(spark, root))
