"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has sent once it is through, divided by
the source's target, so all sources reach their targets at time 1 and what is
sent by any earlier time has the target proportions as well.  The mix is the
start of all documents in order of finish time, cut where it reaches the total.
A source that has to give more than it holds starts over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.tables import documents, running_total, stored

#: ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"
#: The shuffled documents of a source are summed in ranges of about this size, or smaller ones if there are few.
BUCKET_ROWS, LEAST_BUCKETS = 20_000, 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Share the sum of ``source_size`` among sources by weight.

    Sources in code-point order, null last, take the ``weights`` in turn.  No
    source gets more than ``max_repeats`` times its size; what it leaves goes to
    the others by weight.  The sources that hit this limit are those with the
    least size for their weight, so one pass in that order finds the level at
    which the rest stands.  ``share`` is the target in whole words, rounded so
    that all shares add up to the sum.  ``sizes`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("most", (max_repeats * F.col("source_size")).cast("double")).withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / open_weight)
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    levels = levels.select("source", "source_size", F.least(F.col("most"), F.col("weight") * level).alias("target"))
    sent = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    up_to = F.sum("target").over(sent)
    return levels.withColumn("share", (F.round(up_to) - F.round(up_to - F.col("target"))).cast("long"))


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Decide how often each document enters a mix as long as all documents together.

    Returns one row per document, in order of virtual finish time: its id,
    ``size`` in words, ``source_size``, ``target`` (words that its source
    should give, see ``source_targets``), ``taken`` (words that the mix takes,
    repeats counted) and ``finish``.  The mix ends where it is as long as all
    documents together; what a source is sending then counts in part.  A null text has size 0 and is never taken; a null source is
    a source of its own.  Rows that share an id are documents each.  The shuffle
    depends on ids, sizes and ``seed`` alone, so a rerun gives the same mix.
    Other columns are ignored.
    """
    row = F.monotonically_increasing_id()
    queued = _queued(docs.select(row.alias("row"), *_named(F.col(id_col), F.col(text_col), F.col(source_col))), weights, max_repeats, seed)
    mixed = queued.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "finish")
    return mixed.repartitionByRange("finish", id_col).sortWithinPartitions("finish", id_col)


def _named(id_: Column, text: Column, source: Column) -> list[Column]:
    # Without id, the text tells documents apart in the shuffle; hashes skip nulls.
    unnamed = F.when(id_.isNull(), F.xxhash64(text))
    return [id_.alias("id"), source.alias("source"), word_count(text).alias("size"), unnamed.alias("unnamed")]


def _queued(docs: DataFrame, weights: Sequence[int], max_repeats: int, seed: int = 1) -> DataFrame:
    """The shares of ``mix_sources`` in no order, for documents as ``row`` and the columns of ``_named``."""
    rows = stored(docs, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets").withColumnRenamed("source", "of")
    # Hash values are spread evenly, so equal ranges of them hold equally many documents.
    parts = max(LEAST_BUCKETS, rows.count() // BUCKET_ROWS)
    queued = rows.withColumn("shuffle", F.xxhash64("id", "size", F.lit(seed), "unnamed"))
    bucket = F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * parts)
    queued = running_total(queued, F.col("size"), "sent", bucket=bucket, order=["shuffle", "id"], by=["source"])
    queued = stored(queued.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "queued-documents")
    taken = _taken(queued, targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], max_repeats, parts)
    finish = F.try_divide(F.col("sent") + F.col("size"), F.col("target"))
    return queued.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).withColumn("finish", finish)


def _taken(queued: DataFrame, budget: int, max_repeats: int, parts: int) -> DataFrame:
    """Words of each ``row`` in the first ``budget`` words of all copies in order of finish time.

    A copy that its source is sending at time 1 is two pieces, before and after.
    By then the sources have sent the budget together, so copies that would
    begin later need no place in the order.
    """
    copies = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    start = F.col("turn") * F.col("source_size") + F.col("sent")
    copies = copies.withColumn("start", start).where("size > 0 and start < share").withColumn("stop", F.col("start") + F.col("size"))
    early = F.struct(F.least("stop", "share").alias("stop"), (F.least("stop", "share") - F.col("start")).alias("words"))
    late = F.struct("stop", (F.col("stop") - F.col("share")).alias("words"))
    pieces = copies.select("row", "shuffle", "share", F.inline(F.filter(F.array(early, late), lambda p: p["words"] > 0)))
    pieces = pieces.withColumn("finish", F.col("stop") / F.col("share"))
    order = ["finish", "shuffle", "row"]
    pieces = running_total(pieces.select(*order, "words"), F.col("words"), "before", bucket=F.floor(F.col("finish") * parts), order=order)
    return pieces.where(F.col("before") < budget).groupBy("row").agg(F.sum(F.least(F.col("words"), budget - F.col("before"))).alias("taken"))


def draw_mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns, as often as they are taken, in order of finish time.

    A document taken in part comes if at least half of it is taken.  Every row is
    drawn by itself, also if it shares its id or has none.  Columns may have any name.
    """
    # Written once, so that both sides of the join see the same row numbers.
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    doc = F.col("doc")
    shares = _queued(numbered.select("row", *_named(doc[id_col], doc[text_col], doc[source_col])), weights, max_repeats)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    round_ = F.col("source_size") / F.col("target")
    shares = shares.where("size > 0").select("row", "id", times.alias("times"), "finish", round_.alias("round")).where("times > 0")
    copies = numbered.join(shares, "row").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    ordered = copies.select("doc", "id", (F.col("finish") + F.col("copy") * F.col("round")).alias("finish"))
    return ordered.repartitionByRange("finish", "id").sortWithinPartitions("finish", "id").select("doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed by source with weights 5, 2, 1 in turn and at most 3 repeats."""
    return mix_sources(documents(spark, sf_dir))
