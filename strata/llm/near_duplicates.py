"""Near-duplicate documents: similar sets of word shingles, by min-max hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.minmax import Similarity, link_similar, sketch
from strata.llm.words import shingles, split_words
from strata.session import fresh_work_dir
from strata.sources.landing import table_path


def word_similarity(words: int, percent: int = 80, **limits: int) -> Similarity:
    """Compare documents by their distinct shingles of ``words`` lower-cased words."""
    return Similarity(lambda texts: shingles(split_words(texts), words), percent, **limits)


def _row_key() -> Column:
    # Hashing skips nulls, so an id alone would look like a text alone.
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def _components(docs: DataFrame, how: Similarity) -> DataFrame:
    """Every row's ``doc_id``, ``key`` (of its id and text), ``row`` number and ``n_shingles``, and
    ``first``: the same of the row that its component keeps.

    That is the row with the smallest ``doc_id``; rows without an id come last. Texts without
    shingles are only grouped with rows that repeat both id and text.
    """
    spark = docs.sparkSession
    items = docs.select("doc_id", _row_key().alias("key"), "text")
    stored = fresh_work_dir(spark, "sketches")
    sketch(items.withColumn("row", F.monotonically_increasing_id()), how).write.parquet(stored)
    sketches = spark.read.parquet(stored)
    roots = link_similar(items, sketches, how)
    placed = (sketches.select("doc_id", "key", "row", "n_shingles", "node").join(roots, "node", "left")
              .withColumn("component", F.coalesce("root", "node", "key")).drop("node", "root"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "row")
    return placed.join(placed.groupBy("component").agg(F.min(place).alias("first")), "component")


def near_duplicates(docs: DataFrame, how: Similarity) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are linked, directly or through others.

    Returns for every row its ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of its component) and ``kept``, true for exactly one row of each component. A null or
    wordless text has no shingles and is a component of its own. Rows that repeat a ``doc_id`` are
    judged by their own texts. Null ids count as larger than all others, so only a component of rows
    without an id has a null ``component_id``.
    """
    return _components(docs, how).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                                         (F.col("row") == F.col("first.row")).alias("kept"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, similarity of 0.8 or more."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_duplicates(docs, word_similarity(4))


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns stay as they are. Of rows that repeat both ``doc_id`` and text, any one is kept.
    """
    dropped = (_components(docs, word_similarity(words)).filter("key != first.key")
               .select(F.col("key").alias("_row_key")).distinct())
    return (docs.withColumn("_row_key", _row_key()).dropDuplicates(["_row_key"])
            .join(dropped, "_row_key", "left_anti").drop("_row_key"))
