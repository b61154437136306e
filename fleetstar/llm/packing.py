"""Packing documents into training sequences whose windows keep the mixture of sources.

Every source is a queue of token ids.  Deficit round-robin gives each queue a
quantum per window, its share of the window's tokens; a queue sends a document
once its saved-up quanta cover it, and what is left over counts in the next
window.  A document therefore leaves in the window in which the quanta so far
reach the end of the document in its queue.  This needs only the tokens before
it, which are summed per partition, so the deficits carry on from one partition
to the next while all of them are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetstar.llm.subwords import encode, vocabulary_file
from fleetstar.llm.tables import documents, stored

#: Ends every document.
END_ID = 1
#: Sequences of one window.
WINDOW = 128


def token_queues(docs: DataFrame, id_col: str, text_col: str, source_col: str, vocabulary: str) -> DataFrame:
    """Ids of every document, with its partition and the tokens of its source before it there."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sent = TaskContext.get().partitionId(), {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = [np.append(i, np.uint16(END_ID)) for i in encode(vocabulary, some["text"].to_pylist(), special=True)]
                before = []
                for source, i in zip(some["source"].to_pylist(), ids, strict=True):
                    before.append(sent.get(source, 0))
                    sent[source] = before[-1] + len(i)
                yield pa.RecordBatch.from_arrays(
                    [some["id"], some["source"], pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["id", "source", "part", "before", "tokens", "ids"],
                )

    return rows.mapInArrow(tokens, f"id {rows.schema['id'].dataType.simpleString()}, source string, part int, before long, tokens long, ids binary")


def pack_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Mapping[str | None, float] | None = None,
    length: int = 2048,
    vocabulary: str | None = None,
) -> DataFrame:
    """Cut documents into sequences of ``length`` tokens whose windows hold sources in proportion.

    ``weights`` gives the target proportions; a source that it lacks, and every
    source if there are none, weighs as much as it has tokens, so that all
    queues end together.  When a queue ends early the others fill its place.

    Returns one row per piece of a document: its id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit numbers.  Each
    document ends with id 1; a null or empty text is that id alone.  Only a
    window's last sequence is shorter than ``length``, one in ``WINDOW``.  A null
    source is a queue of its own; rows that share an id are documents each.
    Other columns are ignored.
    """
    queues = stored(token_queues(docs, id_col, text_col, source_col, vocabulary or vocabulary_file()), "token-queues", "zstd")
    sums = queues.groupBy("source", "part").agg(F.sum("tokens").alias("sum"))
    queue, total = Window.partitionBy("source"), F.sum("sum").over(Window.partitionBy("source"))
    earlier = F.sum("sum").over(queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sums = stored(sums.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(earlier, F.lit(0)).alias("earlier"), total.alias("total")), "queue-sums")
    everything = queues.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    weight = F.col("total").cast("double")
    for source, own in (weights or {}).items():
        weight = F.when(F.col("of").eqNullSafe(F.lit(source)), F.lit(float(own))).otherwise(weight)
    # Rounds of the scheduler until the document's end is paid for, then the tokens all queues have sent by then.
    rounds = (F.col("before") + F.col("earlier") + F.col("tokens")) / weight
    if weights:
        shares = sums.select("of", "total", weight.alias("weight")).distinct().agg(F.collect_list(F.struct("weight", "total")).alias("shares"))
        sums = sums.join(shares)
        sent = F.aggregate("shares", F.lit(0.0), lambda so_far, s: so_far + F.least(s["weight"] * F.col("rounds"), s["total"]))
    else:
        sent = F.col("rounds") * everything
    placed = queues.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).withColumn("rounds", rounds)
    window = F.greatest(F.ceil(sent / (WINDOW * length) - 1e-9) - 1, F.lit(0)).cast("long")
    placed = placed.select("id", "tokens", "ids", sent.alias("sent"), window.alias("window"))

    def cut(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("sent", "ascending"), ("id", "ascending")])
        at, first = 0, key[0].as_py() << 32
        pieces: list[tuple] = []
        for doc, size, ids in zip(group["id"].to_pylist(), group["tokens"].to_pylist(), group["ids"], strict=True):
            ids = np.frombuffer(ids.as_buffer(), "<u2").astype("<u4")
            start = 0
            while start < size:
                take = min(size - start, length - at % length)
                pieces.append((doc, start, take, size, first + at // length, at % length, ids[start : start + take].tobytes()))
                start, at = start + take, at + take
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces, strict=True), shape, strict=True)], schema=shape)

    kind = placed.schema["id"].dataType.simpleString()
    whole = ("start", "length", "doc_tokens", "sequence_id", "offset")
    shape = pa.schema([("id", to_arrow_type(placed.schema["id"].dataType)), *((c, pa.int64()) for c in whole), ("ids", pa.binary())])
    pieces = placed.groupBy("window").applyInArrow(cut, f"id {kind}, {', '.join(f'{c} long' for c in whole)}, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(documents(spark, sf_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
