"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.subwords import encode, vocabulary_file
from fleetstar.llm.tables import documents, running_total, stored


def token_lengths(docs: DataFrame, *, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row ``length`` per document: the number of its subword ids; a null text has none."""
    path = vocabulary or vocabulary_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(i) for i in encode(path, batch["text"].to_pylist())], pa.int64())], ["length"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "length long")


def length_histogram(docs: DataFrame, *, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """What any context limit keeps of a corpus, one row per length that occurs.

    For each ``length``: ``documents`` and ``tokens`` of just that length;
    ``longer_documents`` and ``longer_tokens``, the sums over all greater
    lengths; ``quantile``, the share of documents up to this length; and
    ``truncated_tokens``, what is left if every document is cut to it.  A limit
    between two lengths keeps the lower one's ``truncated_tokens`` plus the
    difference times its ``longer_documents``.  The largest length's
    ``truncated_tokens`` is the total.  A null or empty text has length 0; no
    documents give no rows.  Other columns are ignored.
    """
    counts = token_lengths(docs, text_col=text_col, vocabulary=vocabulary).groupBy("length").agg(F.count("*").alias("documents"))
    counts = stored(counts.withColumn("tokens", F.col("length") * F.col("documents")), "length-counts")
    everything = counts.agg(F.sum("documents"), F.sum("tokens")).first()
    for name in ("documents", "tokens"):
        counts = running_total(counts, F.col(name), f"longer_{name}", bucket=-F.floor(F.col("length") / 1024), order=[F.desc("length")])
    return counts.select(
        "*",
        ((everything[0] or 0) - F.col("longer_documents")).cast("double").alias("up_to"),
        ((everything[1] or 0) - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_tokens"),
    ).withColumn("quantile", F.col("up_to") / (everything[0] or 1)).drop("up_to")


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length histogram of the whole ``documents`` table."""
    return length_histogram(documents(spark, sf_dir))
