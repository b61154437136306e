"""Exact top-k search by inner product over a bit-sliced index.

Vectors become whole numbers, and each block of rows is stored as bitmaps: one
per attribute and binary digit, with one bit per row.  The scores of all rows
of a block are added up as bitmaps too, each digit of the query's weights
shifting an attribute's slices.  The best rows are then read off the score's
slices from the most significant one downward; only rows that tie at the
boundary are told apart one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.tables import stored

#: Rows whose bitmaps are kept together, and queries that are sent together.
ROWS, QUERIES = 16_384, 128


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis, one bit per row, into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    short = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, short)]).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlices:
    """The bit-sliced index of one block of rows, given as whole numbers."""

    def __init__(self, values: np.ndarray):
        low = values.min(axis=0)
        above = (values - low).astype(np.uint64)
        self.rows = len(values)
        digits = max(1, int(above.max()).bit_length())
        slices = _bitmap(np.stack([(above >> np.uint64(d) & np.uint64(1)).astype(np.uint8).T for d in range(digits)], axis=1))
        # A negative weight adds the complement, which only shifts every score by the same amount.
        self.slices = np.stack([slices, ~slices])

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of sums that rank the rows as their inner products with ``weights``."""
        size, sign = np.abs(weights), (weights < 0).astype(np.intp)
        digits = self.slices.shape[2]
        columns: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + digits)]
        for shift in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> shift & 1)
            for d in range(digits):
                columns[shift + d].append(self.slices[sign[used], used, d])
        total, place, carried = [], 0, np.empty((0, self.slices.shape[3]), np.uint64)
        while place < len(columns) or len(carried):
            left = np.concatenate([carried, *(columns[place] if place < len(columns) else [])])
            carries = []
            while len(left) > 1:
                if len(left) == 2:
                    carries.append(left[:1] & left[1:])
                    left = left[:1] ^ left[1:]
                    break
                n = len(left) // 3
                a, b, c = left[:n], left[n : 2 * n], left[2 * n : 3 * n]
                half = a ^ b
                carries.append(a & b | c & half)
                left = np.concatenate([half ^ c, left[3 * n :]])
            total.append(left[0] if len(left) else np.zeros(self.slices.shape[3], np.uint64))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return total

    def top(self, weights: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """The ``k`` rows with the highest scores among those ``allowed``; ties go to earlier rows."""
        sure, open_ = np.zeros(self.slices.shape[3], np.uint64), _bitmap(allowed.astype(np.uint8))
        if allowed.sum() <= k:
            return np.flatnonzero(allowed)
        for piece in reversed(self.scores(weights)):
            with_piece = sure | open_ & piece
            count = int(np.bitwise_count(with_piece).sum())
            if count <= k:
                sure, open_ = with_piece, open_ & ~piece
            else:
                open_ = open_ & piece
            if count == k:
                break
        certain = _rows(sure)
        return np.concatenate([certain, _rows(open_)[: k - len(certain)]])


def _whole_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.int64) for v in column.to_pylist()])


def top_matches(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` best matches in ``vectors`` for each row of ``queries``.

    Components x count as floor(``scale`` * x); the score is the integer inner
    product.  Returns ``query_id``, ``rank`` from 1, the match's ``id_col`` and
    ``score``; equal scores are ranked by smaller id.  A row is no match for a
    query with its own id.  Rows without id, and vectors that are null, empty or
    hold a null or non-finite component take no part; a query is compared with
    vectors of its own width.  Repeated rows are matches each.  Scores must fit
    64 bits.  Other columns are ignored.

    Blocks of rows meet blocks of queries, so memory depends on neither count.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & finite & (F.size("vector") > 0))

        def pack(group: pa.Table) -> pa.Table:
            group = group.sort_by("id")
            width = group["width"][0].as_py()
            flat = group["vector"].combine_chunks().flatten().to_numpy()
            numbers = np.floor(flat * scale).astype(np.int64).reshape(-1, width)
            return pa.table({"width": [width], "ids": [group["id"].to_numpy().tobytes()], "numbers": [numbers.tobytes()]}, pa.schema({"width": pa.int32(), "ids": pa.binary(), "numbers": pa.binary()}))

        count = max(1, -(-rows.count() // size))
        dealt = rows.withColumn("width", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
        packed = dealt.groupBy("width", "block").applyInArrow(pack, "width int, ids binary, numbers binary")
        return stored(packed.repartition(count), name)

    index, asked = blocks(vectors, ROWS, "row-blocks"), blocks(queries, QUERIES, "query-blocks")
    # One row per block: this pairs blocks, never single rows.
    pairs = index.join(asked.select(F.col("width").alias("of"), F.col("ids").alias("query_ids"), F.col("numbers").alias("weights"))).where("width = of")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, slices = None, None
        for batch in batches:
            for pair in batch.to_pylist():
                ids = np.frombuffer(pair["ids"], np.int64)
                numbers = np.frombuffer(pair["numbers"], np.int64).reshape(len(ids), -1)
                if last != pair["ids"]:
                    last, slices = pair["ids"], BitSlices(numbers)
                query_ids = np.frombuffer(pair["query_ids"], np.int64)
                found = []
                for query, weights in zip(query_ids, np.frombuffer(pair["weights"], np.int64).reshape(len(query_ids), -1), strict=True):
                    best = slices.top(weights, k, ids != query)
                    found.append((np.full(len(best), query), ids[best], numbers[best] @ weights))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "match", "score"])

    best = pairs.select("ids", "numbers", "query_ids", "weights").mapInArrow(search, "query_id long, match long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "match"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("match").alias(id_col), "score")


def top_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches in the whole ``embeddings`` table for each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
