"""Remove boilerplate lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.session import work_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    Lines compare by ``line_key``; keys shorter than ``min_chars`` code points
    never count.  The document with the largest id keeps its copy.  Returns
    the columns of ``docs`` with the text rewritten, plus n_lines (before) and
    n_dropped; earlier columns of these names are replaced.  A null text is
    one empty line.  Rows without an id stay as they are and don't count;
    repeated rows of an id count as one document.

    Long lines travel as two 64-bit hashes.  A key's documents are counted
    by partial aggregates and a join that Spark can split carries the verdict
    back, so neither a very common line nor a huge group of copies meets in
    one task.  The texts themselves are shuffled once at most.
    """
    work_root(docs.sparkSession)
    rows = docs.drop("n_lines", "n_dropped").withColumn(text_col, F.coalesce(text_col, F.lit("")))
    lines = F.split(F.col(text_col), "\n", -1)
    version = F.xxhash64(text_col)
    exploded = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), version.alias("version"), F.posexplode(lines).alias("at", "line")
    )
    key = line_key(F.col("line"))
    long_lines = exploded.where((F.length("line") >= min_chars) & (F.length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)).select(
        "id", "version", "at", F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2")
    )
    holders = long_lines.groupBy("k1", "k2", "id").agg(F.lit(1).alias("one"))
    shared = holders.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    shared = shared.select("k1", "k2", "keeper").checkpoint()  # written first, so that Spark can split a hot line in the join
    gone = long_lines.join(shared, ["k1", "k2"]).where("id < keeper").groupBy("id", "version").agg(F.collect_list("at").alias("__gone"))
    gone = gone.withColumnsRenamed({"id": "__id", "version": "__of"})

    joined = rows.withColumns({"__lines": lines, "__version": version}).join(
        gone, (F.col(id_col) == F.col("__id")) & (F.col("__version") == F.col("__of")), "left"
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    text = F.array_join(F.transform(stay, lambda i: F.get("__lines", i)), "\n")
    return joined.select(
        *[F.when(F.col("__gone").isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in rows.columns],
        F.size("__lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
