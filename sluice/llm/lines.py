"""Remove lines that repeat across documents, such as menus, notices and footers.

Every line is normalised and hashed, and the distinct documents that hold each
hash are counted. Lines that too many documents share stay only in the document
with the smallest id; each text is then put together again from the lines it
keeps, by position. Only hashes and positions are counted and matched; a text is
shuffled once, next to the list of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters stripped at both ends of a line, and those that are lower-cased.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: stripped of blanks, A-Z lower-cased."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(BLANKS))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """The keys that more than ``max_documents`` documents hold, each with the smallest of their ids."""
    return (lines.groupBy("_high", "_low")
            .agg(F.count_distinct("doc_id").alias("_documents"), F.min("doc_id").alias("_first"))
            .where(F.col("_documents") > max_documents).drop("_documents"))


def drop_repeated_lines(documents: DataFrame, min_length: int = 10, max_documents: int = 1) -> DataFrame:
    """Remove lines that more than ``max_documents`` documents hold from all but the first of these.

    Lines end at ``\\n`` and are compared by :func:`line_key`; keys of fewer than
    ``min_length`` characters always stay. A line that repeats within one document
    only is not touched, and the document with the smallest ``doc_id`` keeps all its
    copies of a shared line.

    Returns all rows and columns, with the remaining lines in ``text``, and adds
    ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced. A
    null text counts as empty, which is one empty line. Rows with equal ``doc_id``
    are one document. Rows without an id stay whole and count for no line. An empty
    table gives no rows.
    """
    documents = documents.drop("n_lines", "n_dropped")
    # Rows of one id may differ, so positions belong to an id and a text.
    mark = F.xxhash64("text").alias("_mark")
    lines = (documents.where("doc_id is not null").select("doc_id", "text", mark)
             .select("doc_id", "_mark", F.posexplode(F.transform(_lines(F.col("text")), line_key)).alias("_at", "_key"))
             .where(F.length("_key") >= min_length)
             .select("doc_id", "_mark", "_at", F.xxhash64("_key").alias("_high"),
                     F.xxhash64(F.lit("low"), "_key").alias("_low")))
    # As one struct, the hashes are no key by which the counts are already dealt, so
    # Spark shuffles both sides for this join and can split a very common line over tasks.
    repeated = repeated_lines(lines, max_documents).select(F.struct("_high", "_low").alias("_line"), "_first")
    dropped = (lines.join(repeated, F.struct("_high", "_low") == F.col("_line")).where("doc_id != _first")
               .groupBy("doc_id", "_mark").agg(F.collect_set("_at").alias("_dropped")))
    split = (documents.withColumn("_mark", mark).join(dropped, ["doc_id", "_mark"], "left")
             .withColumn("_lines", _lines(F.col("text")))
             .withColumn("n_lines", F.size("_lines").cast("bigint"))
             .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n"))
    return split.withColumn("text", text).select(*documents.columns, "n_lines", "n_dropped")


def document_lines(spark, tables_dir: str) -> DataFrame:
    """What is left of every document once lines found in an earlier document are gone."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS place
    FROM documents),
keyed AS (
    SELECT *, trim(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS key
    FROM lines),
shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) > 1),
judged AS (
    SELECT doc_id, place, line, coalesce(doc_id != first_id, false) AS dropped
    FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
