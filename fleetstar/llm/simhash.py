"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in a few bits belong together.  To find such fingerprints
without comparing all of them, the 64 bits are seen as a ring of segments.  If
two fingerprints differ in at most t bits over m segments, then from some
segment on every run of l consecutive segments differs in at most l*t/m bits.
With m = 2t+1 this makes the first two segments of that run equal, and one of
the next two as well.  Fingerprints meet only where three segments agree, and
only pairs whose whole run keeps within the budgets get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.components import components
from fleetstar.llm.tables import columns_of, documents, stored

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text in UTF-8: a bit is set if over half the shingles' hashes set it.

    Letters A-Z count as lower case; ASCII white space separates words.  A text
    shorter than a shingle is one shingle; without words the result is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - n + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row (id, fp) per document, the fingerprint as a signed 64-bit integer."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fp"])

    return source.mapInArrow(hashed, f"id {source.schema['id'].dataType.simpleString()}, fp long")


def _segments(count: int) -> list[int]:
    """Masks that cut the 64 bits into ``count`` segments of nearly equal width."""
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of ids whose distinct fingerprints ``fp`` differ in at most ``max_distance`` bits.

    A pair comes once for each run of segments that shows it.
    """
    if max_distance < 1:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    m = 2 * max_distance + 1
    masks = _segments(m)
    starts = []
    for i in range(m):
        ring = [masks[(i + k) % m] for k in range(m)]
        # With one bit allowed the ring has three segments, of which two are equal.
        thirds = ring[2:4] if m > 3 else [0]
        starts += [(i, ring[0] | ring[1] | third) for third in thirds]
    keys = F.array(*[
        F.struct(F.lit(k).alias("run"), F.col("fp").bitwiseAND(_signed(mask)).alias("bits")) for k, (_, mask) in enumerate(starts)
    ])
    keyed = prints.select("id", "fp", F.explode(keys).alias("key")).select("id", "fp", "key.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    differing = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    within = F.lit(False)
    for i in range(m):
        run, kept = 0, F.lit(True)
        for length in range(1, m + 1):
            run |= masks[(i + length - 1) % m]
            kept = kept & (F.bit_count(differing.bitwiseAND(_signed(run))) <= length * max_distance // m)
        within = within | (F.col("l.run").isin([k for k, (start, _) in enumerate(starts) if start == i]) & kept)
    pairs = left.join(right, (F.col("l.run") == F.col("r.run")) & (F.col("l.bits") == F.col("r.bits")) & (F.col("l.fp") < F.col("r.fp")) & within)
    return pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def simhash_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_distance`` differing bits, its own included.  Other columns of
    ``docs`` are ignored, whatever their names.  A null text counts as empty;
    documents without words share fingerprint 0 and so one group.  Rows without
    an id keep their fingerprint, link with nothing and get a null
    ``component_id``; a repeated id gives a row each time.  Documents with equal
    fingerprints are compared as one, so a text with millions of copies costs
    no more than a single one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(near_fingerprints(distinct, max_distance))
    labels = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "fp", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each near-duplicate group: that of the smallest id.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    groups = simhash_groups(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_distance=max_distance)
    losers = groups.groupBy(id_col).agg(F.min("component_id").alias("first"), F.count("*").alias("rows")).where(F.col(id_col).isNotNull())
    losers = stored(losers.where((F.col("first") != F.col(id_col)) | (F.col("rows") > 1)), "near-duplicates")
    kept = docs.join(losers.select(id_col), id_col, "left_anti")
    repeated = losers.where(F.col("first") == F.col(id_col)).select(id_col)
    if repeated.isEmpty():
        return kept.select(*columns_of(docs))
    return kept.select(*columns_of(docs)).union(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*columns_of(docs)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(documents(spark, sf_dir))
