"""Removal of boilerplate: lines that many different sites carry.

A line's spread is its number of distinct sites, not of occurrences, so a line that one
site repeats a million times is left alone.  HyperLogLog sketches per line hash merge by
aggregation, which a very common line costs no more than a rare one.  Lines whose
estimate lies near the threshold are counted exactly.  Only hashes travel; the texts are
read again when their lines are taken out.  Everything is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Staging
from ..sources.tables import read_table
from .names import unused

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Base-2 logarithm of the sketch size; the relative standard error is 1.04 / sqrt(2 ** 10).
SKETCH_SIZE_LOG = 10
#: Estimates within so many standard errors of the threshold are replaced by exact counts.
ERRORS_APART = 5


def text_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def line_table(docs: DataFrame, site: str) -> DataFrame:
    """One row per non-blank line: document key, line number, line hash and site."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(site).alias("site"), F.posexplode(text_lines("text")).alias("pos", "line"))
    return lines.where(F.trim("line") != "").select("doc_id", "text_hash", "pos", F.xxhash64(F.trim("line")).alias("line_hash"), "site")


def widespread_lines(lines: DataFrame, min_sites: int, staging: Staging) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` sites, with the first document that has each."""
    margin = ERRORS_APART * 1.04 / 2 ** (SKETCH_SIZE_LOG / 2)
    low, high = min_sites * (1 - margin), min_sites * (1 + margin)
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE_LOG))).alias("sites"),
        F.min("doc_id").alias("keeper"),
    )
    spread = staging.add(spread.where(F.col("sites") >= low), "spread")
    near = spread.where(F.col("sites") <= high).select("line_hash")
    exact = lines.join(near, "line_hash", "left_semi").groupBy("line_hash").agg(F.count_distinct("site").alias("exact_sites"))
    counted = spread.join(exact, "line_hash", "left")
    return counted.where(F.coalesce("exact_sites", "sites") >= min_sites).select("line_hash", "keeper")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """Take widespread lines out of every document but the first that has them.

    "First" is the smallest ``doc_id``, so no content is lost from the corpus as a whole.
    Lines are compared without leading and trailing spaces; blank lines stay.  All
    documents and columns stay; ``lines_removed`` is added (an input column of that name
    is replaced).  A null text stays null; a null site adds nothing to a line's spread.
    """
    with Staging(docs.sparkSession, "lines") as staging:
        lines = staging.add(line_table(docs, site), "lines", keep=True)
        widespread = staging.add(widespread_lines(lines, min_sites, staging), "widespread", keep=True)
    # Helper columns get names that the documents do not use.
    removed, key, text_hash, parts = unused(docs, "removed", "key", "text_hash", "parts")
    flags = (
        lines.join(widespread, "line_hash", "inner")
        .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash))
        .agg(F.collect_set("pos").alias(removed))
    )
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(text_hash))
    # The parts are used twice below, so Spark keeps them as a column and splits each text once.
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(removed))
    rest = F.array_join(F.transform(kept, lambda i: F.col(parts)[i]), "\n")
    return (
        docs.join(flags, same, "left")
        .withColumn(parts, F.when(F.col(removed).isNotNull(), text_lines("text")))
        .withColumn("lines_removed", F.coalesce(F.array_size(removed), F.lit(0)))
        .withColumn("text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(rest))
        .select(*[c for c in docs.columns if c.lower() != "lines_removed"], "lines_removed")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "lines_removed")


#: The same documents by exact counts alone.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS pos
    FROM documents
), widespread AS (
    SELECT trim(line) AS line, min(doc_id) AS keeper FROM lines WHERE trim(line) <> ''
    GROUP BY 1 HAVING count(DISTINCT source) >= 10
), kept AS (
    SELECT l.doc_id, string_agg(l.line, chr(10) ORDER BY pos) FILTER (w.line IS NULL OR w.keeper = l.doc_id) AS text,
           count(*) FILTER (w.keeper <> l.doc_id) AS lines_removed
    FROM lines l LEFT JOIN widespread w ON trim(l.line) = w.line GROUP BY 1
)
SELECT d.doc_id, d.source, CASE WHEN d.text IS NOT NULL THEN coalesce(k.text, '') END AS text,
       coalesce(lines_removed, 0)::INT AS lines_removed
FROM documents d LEFT JOIN kept k USING (doc_id)
"""
