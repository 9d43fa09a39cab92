"""Allow or block pages by their URLs: a short list of rules first, a model of lexical features for the rest.

Everything here is a Spark expression, join or aggregation.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.session import work_root

# (verdict, host and path): a rule covers its host and all subdomains where the path starts with the rule's.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
FEATURES = (
    "url_length", "host_length", "host_labels", "hyphens", "path_depth", "path_length", "digit_ratio", "entropy", "n_parameters",
    "suffix_share", "suffix_seen", "domain_share", "domain_seen",
)
SUFFIXES = {"suffix": 1, "domain": 2}  # how many of the host's last labels each statistic is kept for


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path behind the first ``://``; both empty without one."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that covers a URL, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        covers = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(covers, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digits, entropy and parameters of a URL."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def bits(total: Column, char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char))) / size / F.length(char)
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": F.length(url), "host_length": F.length(host), "host_labels": F.size(F.split(host, r"\.")),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"))),
        "path_depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")), "path_length": F.length(path),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0), bits),
        "n_parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


def with_features(urls: DataFrame, statistics: DataFrame, own: Column | None = None) -> DataFrame:
    """``urls`` (url, host, path, ...) with the columns of ``FEATURES``.

    ``own`` is a row's label where the row itself is counted in the
    statistics; it is taken out, so that a row doesn't tell its own label.
    """
    columns = lexical(F.col("url"), F.col("host"), F.col("path"))
    for name, labels in SUFFIXES.items():
        seen = statistics.where(F.col("labels") == labels).select(
            F.col("ending").alias(f"{name}_of"), F.col("n").alias(f"{name}_n"), F.col("blocked").alias(f"{name}_blocked")
        )
        urls = urls.withColumn(f"{name}_of", last_labels(F.col("host"), labels)).join(seen, f"{name}_of", "left")
        n, blocked = F.coalesce(f"{name}_n", F.lit(0)), F.coalesce(f"{name}_blocked", F.lit(0))
        if own is not None:
            n, blocked = n - 1, blocked - own
        columns |= {f"{name}_share": (blocked + 1) / (n + 2), f"{name}_seen": F.log1p(n)}
    return urls.select("*", *[columns[f].cast("double").alias(f) for f in FEATURES])


@dataclass
class UrlModel:
    """Boosted trees over lexical features, and how often labelled URLs of each host ending are blocked."""

    trees: PipelineModel | None
    statistics: DataFrame

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with prediction, 1.0 where the model blocks."""
        if self.trees is None:
            return urls.withColumn("prediction", F.lit(0.0))
        return self.trees.transform(with_features(urls, self.statistics))


def learn_urls(labelled: DataFrame, per_class: int = 5_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """Boosted trees from rows (url, host, path, blocked 0/1).

    Host endings are counted over all rows; the trees learn from the
    ``per_class`` rows of each label whose URLs have the least hashes.  Without
    rows of both labels there are no trees, and nothing is blocked.
    """
    endings = F.explode(F.array(*[F.struct(F.lit(n).alias("labels"), last_labels(F.col("host"), n).alias("ending")) for n in SUFFIXES.values()]))
    counted = labelled.select("blocked", endings.alias("e")).groupBy("e.labels", "e.ending")
    statistics = counted.agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("blocked"))
    work_root(labelled.sparkSession)
    sample = [labelled.where(F.col("blocked") == b).orderBy(F.xxhash64("url"), "url").limit(per_class) for b in (0, 1)]
    rows = with_features(sample[0].union(sample[1]), statistics, own=F.col("blocked")).select("blocked", *FEATURES).checkpoint()
    if rows.select("blocked").distinct().count() < 2:
        return UrlModel(None, statistics)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    booster = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7)
    fitted = booster.fit(assembler.transform(rows))
    return UrlModel(PipelineModel([assembler, fitted]), statistics)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, model: UrlModel | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rows (id, host, path, rule, verdict), one for each row of ``pages``.

    The longest rule that covers a URL decides ``allow`` or ``block``; where
    none does, ``rule`` is null and ``model`` decides.  Without a model, one is
    learnt from the URLs of ``pages`` that rules cover.  A null URL, or one
    without ``://``, has an empty host and path, which no rule covers.
    Repeated rows and null ids stay; other columns are left out.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        labelled = urls.where("ruled is not null").select("url", "host", "path", (F.col("ruled.verdict") == "block").cast("int").alias("blocked"))
        model = learn_urls(labelled)
    by_model = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    judged = model.blocked(urls.where("ruled is null")).select("id", "host", "path", F.lit(None).cast("string").alias("rule"), by_model.alias("verdict"))
    ruled = urls.where("ruled is not null").select("id", "host", "path", "ruled.rule", "ruled.verdict")
    return ruled.union(judged).withColumnRenamed("id", id_col)
