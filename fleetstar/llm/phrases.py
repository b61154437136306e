"""Word phrases that occur together more often than their parts suggest, by sampling.

A sample of the documents proposes the frequent phrases.  One pass over all
documents then counts them exactly, together with their border: the phrases
that were not proposed though all their parts were.  A border phrase that turns
out frequent means that the sample missed something, so a further pass counts
what becomes possible through it, until a pass finds nothing new.  The sample
decides only how much is counted in which pass, never the result.

These passes count 48-bit codes, as most phrases of the border are rare and need
not be spelled.  A last pass spells and counts the few whose code is frequent, so
phrases that share a code are told apart.  The proposed and the frequent phrases
travel as bitmaps of fixed size; a phrase that shares a bit with one of them is
counted too, which costs time but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.tables import documents, stored
from fleetstar.operators.skew import salted_join

#: Words whose phrases are counted together before they are sent on.
CHUNK = 1 << 19

#: A counted phrase travels as one number: 48 bits of its code, this mark, and its count up to the most that fits.
PART, MOST = 1 << 15, (1 << 15) - 1

STOP = b"."
#: Lower-cases A-Z and turns everything that ends a piece into the stop.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + STOP * 10)


def _proposed(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slots = codes >> np.uint64(16) & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(slots >> np.uint64(3)).astype(np.intp)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Words:
    """The words of some texts as places in their vocabulary, which also holds the stop that ends a piece or a text."""

    def __init__(self, texts: list[bytes], lang: str):
        spaced = [(t.translate(LETTERS).replace(STOP, b" " + STOP + b" ") + b" " + STOP).lstrip() for t in texts]
        split = pc.ascii_split_whitespace(pa.array(spaced, pa.large_string()))
        #: Where each text begins among the words, and where the last ends.
        self.starts = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        self.ids, self.vocabulary = words.indices.to_numpy(), words.dictionary.cast(pa.large_binary())
        salt = xxhash.xxh32_intdigest(lang)
        hashes = (0 if w == STOP else max(1, xxhash.xxh64_intdigest(w, salt)) for w in self.vocabulary.to_pylist())
        #: A number for each word of the text that differs from language to language; 0 is the stop.
        self.codes = np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.ids]

    def spelled(self, at: np.ndarray, n: int) -> tuple[pa.Array, np.ndarray]:
        """The phrases of ``n`` words that begin at the given places, and how often each does."""
        keys = self.ids[at].astype(np.int64)
        for k in range(1, n):
            keys = pa.array(keys * len(self.vocabulary) + self.ids[at + k]).dictionary_encode().indices.to_numpy().astype(np.int64)
        times = np.bincount(keys)
        some = np.zeros(len(times), np.int64)
        some[keys] = at
        some, times = some[times > 0], times[times > 0]
        words = [self.vocabulary.take(pa.array(self.ids[some + k])) for k in range(n)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())), times


def _possible(words: np.ndarray, max_words: int, known: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where phrases begin whose parts are all ``known`` but were not all so ``before``, and their codes.

    Without ``before`` this begins with all single words.
    """
    is_word = words != 0
    if before is None:
        yield 1, np.flatnonzero(is_word), words[is_word]
    codes, within = words, is_word & _proposed(known, words)
    earlier = None if before is None else is_word & _proposed(before, words)
    for n in range(2, max_words + 1):
        # Both phrases that lack the first or the last word must be known.
        at = np.flatnonzero(within[:-1] & within[1:])
        code = (codes[at] ^ codes[at] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[at + n - 1]
        counted = np.zeros(len(at), bool) if earlier is None else (earlier[:-1] & earlier[1:])[at]
        yield n, at[~counted], code[~counted]
        size = max(len(within) - 1, 0)
        within, codes = np.zeros(size, bool), np.zeros(size, np.uint64)
        within[at], codes[at] = _proposed(known, code), code
        if earlier is not None:
            earlier = np.zeros(size, bool)
            earlier[at] = counted & _proposed(before, code)


def _parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into runs of about ``most`` in all."""
    runs = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    return pairwise([0, *runs.tolist(), len(sizes)]) if len(sizes) else iter(())


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    """The words of each language in a batch, some texts at a time."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        rows = batch["text"].filter(pc.equal(batch["lang"], lang))
        for start, end in _parts(pc.binary_length(rows).to_numpy(), 6 * CHUNK):
            yield lang, _Words(rows[start:end].to_pylist(), lang)


def _encoded(texts: DataFrame, sample: float) -> DataFrame:
    """All texts as word codes, written once; the share ``sample`` of them is marked as ``sampled``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(1)
        for _, words in chain.from_iterable(map(_chunks, batches)):
            size = len(words.starts) - 1
            codes = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer((8 * words.starts).astype(np.int32)), pa.py_buffer(words.codes)])
            yield pa.RecordBatch.from_arrays([pa.array(draw.random(size) < sample), codes], ["sampled", "codes"])

    return stored(texts.mapInArrow(encode, "sampled boolean, codes binary"), "word-codes", "zstd")


def _in_ranges(counted: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counted phrases as one row for each range of codes, the first ``bits`` of which are equal.

    ``heads`` has the first 16 bits of each code and its count, ``rests`` the
    other 32 bits.  In order, heads repeat and take next to no room once compressed.
    """
    numbers = counted.view(np.uint64)
    keys = numbers & np.uint64(0xFFFF << 48) | (numbers & np.uint64(0xFFFF)) << np.uint64(32) | numbers >> np.uint64(16) & np.uint64(0xFFFFFFFF)
    keys.sort()
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    cuts = pa.array(np.append(first, len(keys)).astype(np.int32))
    halves = ((keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32))
    return pa.RecordBatch.from_arrays([pa.array(ranges[first]), *(pa.ListArray.from_arrays(cuts, pa.array(h.view(np.int32))) for h in halves)], ["range", "heads", "rests"])


def _frequent_codes(encoded: DataFrame, max_words: int, min_count: int, known: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """One pass: the codes of frequent phrases among those that ``known`` makes possible and ``before`` did not.

    The bit ``PART`` of a code is set if the phrase can be part of a longer one.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((known, before))
    # A few ranges for each task of the shuffle.
    bits = min(16, (4 * int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["codes"]
            for start, end in _parts(pc.binary_length(texts).to_numpy(), 8 * CHUNK):
                words = np.frombuffer(b"".join(texts[start:end].to_pylist()), np.uint64)
                for n, _, codes in _possible(words, max_words, *shared.value):
                    marked = codes & np.uint64(2**64 - 2**16) | np.uint64(PART * (n < max_words))
                    found, times = (c.to_numpy() for c in pc.value_counts(pa.array(marked.view(np.int64))).flatten())
                    # A count beyond what fits goes in several rows.
                    rows = -(-times // MOST)
                    left = np.repeat(times, rows) - MOST * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
                    yield _in_ranges(np.repeat(found, rows) | np.minimum(left, MOST), bits)

    # Most codes of the border occur once, so adding them up before the shuffle would only take memory.
    rows = encoded.select("codes").mapInArrow(count, "range int, heads array<int>, rests array<int>").repartition("range")
    rows = rows.select("range", F.inline(F.arrays_zip("heads", "rests")).alias("head", "rest"))
    start, rest = F.shiftleft(F.shiftright("head", 16).cast("long"), 48), F.shiftleft(F.col("rest").cast("long").bitwiseAND(0xFFFFFFFF), 16)
    code = start.bitwiseOR(rest).bitwiseOR(F.col("head").bitwiseAND(PART).cast("long"))
    # The range is part of the code; naming it keeps the rows where they are.
    counts = rows.groupBy("range", code.alias("code")).agg(F.sum(F.col("head").bitwiseAND(MOST)).alias("times"))
    found = stored(counts.where(F.col("times") >= min_count).select("code"), "frequent-phrases")
    shared.destroy()
    return found


def _with_phrases(bitmap: np.ndarray, found: DataFrame) -> np.ndarray:
    """The bitmap with the phrases of ``found`` added, gathered from pieces of 4 KB."""
    slot = F.shiftright("code", 16).bitwiseAND(8 * len(bitmap) - 1)
    pieces = found.groupBy(F.shiftright(slot, 15).alias("piece")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1)).alias("bits"))
    bitmap = bitmap.copy()
    for piece, bits in pieces.collect():  # As many bytes as the bitmap has, at most.
        bitmap[piece << 12 : (piece + 1) << 12] |= np.frombuffer(bits, np.uint8)
    return bitmap


def _mined(encoded: DataFrame, max_words: int, min_count: int, known: np.ndarray) -> np.ndarray:
    """A bitmap that holds all phrases that occur ``min_count`` times, whatever phrases are ``known`` beforehand."""
    before, found = None, known
    while True:
        frequent = _frequent_codes(encoded, max_words, min_count, known, before)
        found = _with_phrases(found, frequent)
        now = _with_phrases(known, frequent.where(F.col("code").bitwiseAND(PART) != 0))
        if np.array_equal(now, known):
            return found
        known, before = now, known


def _spelled(texts: DataFrame, max_words: int, min_count: int, frequent: np.ndarray) -> DataFrame:
    """The last pass: phrases in the bitmap ``frequent``, spelled and counted, and all words of each language."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in chain.from_iterable(map(_chunks, batches)):
            counts = [(0, pa.array([""]), np.array([np.count_nonzero(words.codes)]))]
            for n, at, codes in _possible(words.codes, max_words, shared.value, None):
                counts.append((n, *words.spelled(at[_proposed(shared.value, codes)], n)))
            for n, phrases, times in counts:
                columns = [pa.repeat(lang, len(times)), pa.repeat(pa.scalar(n, pa.int32()), len(times)), phrases.cast(pa.string()), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "times"])

    rows = texts.mapInArrow(count, "lang string, words int, phrase string, times long")
    counts = rows.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
    found = stored(counts.where((F.col("times") >= min_count) | (F.col("words") == 0)), "phrase-counts")
    shared.destroy()
    return found


def frequent_phrases(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    sample: float = 0.25,
    bitmap_bits: int = 25,
) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language, with exact counts.

    Returns ``lang``, ``words`` (how many), ``phrase`` (space-joined) and
    ``times``.  One row of each language has no words and an empty phrase; its
    ``times`` counts all words.  Letters A-Z count as lower case, blanks and tabs
    separate words, and no phrase reaches across punctuation, a line break or two
    documents.  A null text is empty and a null language ``und``.  Repeated rows
    count each time; other columns are ignored.

    ``sample`` is the share of documents that proposes phrases, and the bitmaps of
    phrases have two to the power of ``bitmap_bits`` bits: 4 MB, to be raised for
    corpora with hundreds of millions of frequent phrases.  Both affect only the
    time taken.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    nothing = np.zeros(1 << (bitmap_bits - 3), np.uint8)
    # Support in the sample is lowered, so that few frequent phrases are missed.
    lowered = max(1, int(0.8 * sample * min_count))
    encoded = _encoded(texts, sample)
    proposed = _mined(encoded.where("sampled"), max_words - 1, lowered, nothing)
    return _spelled(texts, max_words, min_count, _mined(encoded, max_words, min_count, proposed))


def collocations(phrases: DataFrame, *, top: int = 2000, cover_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``phrases`` is what ``frequent_phrases`` returns.  A phrase that occurs ``a``
    times is cut in two in every way; with ``l`` and ``r`` occurrences of the two
    parts, the cut scores floor(1000000 * a * a / (l * r)), and the lowest score
    counts (of equal ones, that of the earliest cut).  A phrase is left out if a
    longer one holds it and occurs at least ``cover_percent`` percent as often.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; ties are ranked by ``a``, then by phrase.
    """
    word = F.split("phrase", " ")
    whole = phrases.where("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"), word.alias("word"))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("word", start, length), " ")

    # A phrase of n words inside one of more lies inside one of n + 1 that occurs at least as often.
    shorter = F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase")
    covers = whole.where("words > 2").select("lang", shorter, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = whole.join(covers, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a")))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))

    def of(phrase: str) -> Column:
        return F.concat("lang", F.lit("\n"), F.col(phrase)).alias("of")

    # A frequent word begins many phrases; these are dealt among several tasks.
    for side, name in (("left", "l"), ("right", "r")):
        times = phrases.where("words > 0").select(of("phrase"), F.col("times").alias(name))
        cuts = salted_join(cuts.select("*", of(side)), times, "of", how="inner", salt_from="phrase").drop("of")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(15,0)")

    ratio = (F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), exact("l") * exact("r"))
    cuts = cuts.withColumn("over", ratio[0]).withColumn("under", ratio[1]).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each share, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 leading phrases of two or three words in each language of the whole ``documents`` table."""
    return collocations(frequent_phrases(documents(spark, sf_dir)))
