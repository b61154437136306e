"""Which tokens of two tokenizers cover the same bytes, and how often across a corpus.

Both tokenizers cut the same bytes, and where both cut at the same place, the
text falls into independent parts.  Such a shared cut is searched near the middle
of an interval by bisection, and both halves are treated alike until no interval
has one; what is left are the smallest groups of tokens that cover the same bytes.
All intervals of a level are halved together.

Documents are aligned in blocks of a few megabytes.  A block keeps each pair of
linked ids once, so a pair that nearly every document holds meets its total of the
whole corpus once a block, not once a document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.subwords import encode, encoding, vocabulary_file
from fleetstar.llm.tables import documents, stored

#: Characters of text that are aligned together.
BLOCK = 4 << 20

PIECES_FILE = "piece_bpe_32k.model"
#: How a piece vocabulary writes a blank.
BLANK = "▁"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising lists of cuts meet: the indexes in ``a`` and in ``b`` of each shared cut.

    Both lists must begin with the same cut and end with the same.
    """

    def nearest(i: np.ndarray, side: str) -> np.ndarray:
        """The first shared cut from each index on, rightward or leftward, leaping from list to list."""
        back = side == "right"
        moving = np.arange(len(i))
        while len(moving):
            j = np.searchsorted(b, a[i[moving]], side) - back
            apart = b[j] != a[i[moving]]
            moving = moving[apart]
            i[moving] = np.searchsorted(a, b[j[apart]], side) - back
        return i

    low, high = np.array([0]), np.array([len(a) - 1])
    found = [np.unique([0, len(a) - 1])]
    while True:
        wide = high - low > 1
        low, high = low[wide], high[wide]
        if not len(low):
            break
        middle = (low + high) // 2
        cut = nearest(middle.copy(), "left")
        none = cut == high
        cut[none] = nearest(middle[none], "right")
        split = cut > low
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split]]), np.concatenate([cut[split], high[split]])
    in_a = np.sort(np.concatenate(found))
    return in_a, np.searchsorted(b, a[in_a])


def linked_tokens(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (token of ``a``, token of ``b``) whose bytes overlap; cuts as in ``shared_cuts``.

    Where a token ends, it overlaps one token of the other side; each overlap ends
    with a token of one side or, at a shared cut, of both.
    """

    def overlapped(own: np.ndarray, other: np.ndarray, own_cuts: np.ndarray, other_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.ones(len(own), bool)
        inner[own_cuts] = False
        tokens = np.flatnonzero(inner)
        group = np.searchsorted(own_cuts, tokens)
        partner = other_cuts[group]
        several = partner - other_cuts[group - 1] > 1
        partner[several] = np.searchsorted(other, own[tokens[several]])
        return tokens - 1, partner - 1

    a_inner, a_partner = overlapped(a, b, in_a, in_b)
    b_inner, b_partner = overlapped(b, a, in_b, in_a)
    return np.concatenate([in_a[1:] - 1, a_inner, b_partner]), np.concatenate([in_b[1:] - 1, a_partner, b_inner])


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
    """A piece vocabulary and the bytes of each id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(map(model.id_to_piece, range(size)))]
    return model, pa.array(spelled, pa.large_binary())


@lru_cache(maxsize=2)
def _bytes(path: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary."""
    encoder = encoding(path)
    return pa.array([encoder.decode_single_token_bytes(i) for i in range(encoder.max_token_value + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def _written(size: int) -> pa.Array:
    """Each id in decimal, first before a comma, then before the mark that ends one side of a group."""
    return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())


def _joined(strings: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Per document, the strings of its ids in a row."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), strings.take(pa.array(ids))), pa.scalar(b"", pa.large_binary()))


def _aligned(texts: Sequence[str | None], byte_path: str, piece_path: str, digest: bool) -> tuple[dict, dict]:
    """The alignment of one block of documents: lists of their figures and linked id pairs, and the packed columns."""
    model, piece_bytes = _pieces(piece_path)
    spaced = pa.array([b" " + t.encode() if t else b"" for t in texts], pa.large_binary())
    usable = np.array([bool(t) for t in texts])
    sides = []
    for spelled, encoded in (
        (_bytes(byte_path), encode(byte_path, [" " + t if t else None for t in texts])),
        (piece_bytes, model.encode([t or "" for t in texts], num_threads=1)),
    ):
        ids, sizes = np.concatenate([np.asarray(i, np.int64) for i in encoded]), np.fromiter(map(len, encoded), np.int64, len(encoded))
        usable &= pc.equal(_joined(spelled, ids, sizes), spaced).to_numpy(zero_copy_only=False)
        sides.append((spelled, ids, sizes))
    (a_ids, a_sizes, a), (b_ids, b_sizes, b) = (
        (kept := ids[np.repeat(usable, sizes)], sizes * usable, np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy()[kept])]))
        for spelled, ids, sizes in sides
    )
    in_a, in_b = shared_cuts(a, b)
    a_tokens, b_tokens = linked_tokens(a, b, in_a, in_b)
    document = np.repeat(np.arange(len(texts)), a_sizes)
    links = pa.array(a_ids[a_tokens] << 32 | b_ids[b_tokens]).dictionary_encode()
    pairs, places = links.dictionary, links.indices.to_numpy().astype(np.int64)
    held, held_times = np.unique(document[a_tokens] * len(pairs) + places, return_counts=True)

    size = max(len(spelled) for spelled, _, _ in sides)
    groups = np.zeros(len(a_ids) + len(b_ids), np.int64)
    a_ids[in_a[1:] - 1] += size
    b_ids[in_b[1:] - 1] += 2 * size
    groups[np.arange(len(a_ids)) + np.repeat(in_b[:-1], np.diff(in_a))] = a_ids
    groups[np.arange(len(b_ids)) + np.repeat(in_a[1:], np.diff(in_b))] = b_ids
    written = [text[:-1] for text in _joined(_written(size), groups, a_sizes + b_sizes).to_pylist()]
    lists = {
        "n_a": a_sizes,
        "n_b": b_sizes,
        "n_groups": np.bincount(document[in_a[1:] - 1], minlength=len(texts)),
        "n_links": np.bincount(document[a_tokens], minlength=len(texts)),
        "groups": [hashlib.sha256(text).hexdigest() if text else "" for text in written] if digest else [text.decode() for text in written],
        "pairs": pairs,
        "times": np.bincount(places, minlength=len(pairs)),
    }
    return lists, {
        "held": pa.compress(np.diff(held, prepend=0).tobytes(), "zstd", asbytes=True),
        "held_times": pa.compress(held_times.tobytes(), "zstd", asbytes=True),
        "n_held": len(held),
    }


def aligned_blocks(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", byte_vocabulary: str | None = None, piece_vocabulary: str | None = None, digest: bool = False
) -> DataFrame:
    """Align all documents and write the result, one row per block of documents.

    A block lists its documents' figures, each pair of linked ids once with how
    often it is linked in the block, and, packed, which pairs each document holds.
    """
    byte_path = byte_vocabulary or vocabulary_file()
    piece_path = piece_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (
        f"id array<{source.schema['id'].dataType.simpleString()}>, {', '.join(f'{f} array<bigint>' for f in figures)}, groups array<string>, "
        "pairs array<bigint>, times array<bigint>, held binary, held_times binary, n_held bigint"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends)) + 1):
                if len(rows):
                    part = batch.slice(rows[0], len(rows))
                    lists, packed = _aligned(part["text"].to_pylist(), byte_path, piece_path, digest)
                    cells = {"id": part["id"], **{name: pa.array(values) for name, values in lists.items()}}
                    columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in cells.values()]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.array([v]) for v in packed.values())], [*cells, *packed])

    return stored(source.mapInArrow(align, schema).withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")


def token_pairs(blocks: DataFrame) -> DataFrame:
    """How often each two ids are linked in all ``blocks``: ``a``, ``b``, ``links``, and whether no other ``a`` has more links with ``b``."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("p.pairs", "p.times")
    totals = each.groupBy("pairs").agg(F.sum("times").alias("links")).select(F.shiftright("pairs", 32).alias("a"), F.col("pairs").bitwiseAND((1 << 32) - 1).alias("b"), "links")
    return totals.withColumn("is_best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def align_tokens(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", byte_vocabulary: str | None = None, piece_vocabulary: str | None = None, digest: bool = False
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a piece vocabulary (B).

    Two tokens are linked where their bytes overlap; a group is a smallest run of
    tokens that covers the same bytes on both sides.  One row per document:

    * its id, ``n_a`` and ``n_b`` tokens, ``n_groups`` and ``n_links``;
    * ``n_best``, its links whose pair of ids is the most frequent of the corpus
      for the id of B, ties included, and ``count_sum``, the sum over its links of
      how often their pair is linked in the corpus;
    * ``groups``, the ids of each group as ``a1,a2|b1;a3|b2``, or with ``digest``
      the SHA-256 of that text in hexadecimal.

    B begins a text with a blank, so A reads a blank before each text.  A text that
    is null or empty, or that either vocabulary does not give back byte by byte,
    has no tokens: zeros and an empty ``groups``.  Repeated rows count each time;
    other columns are ignored.
    """
    blocks = aligned_blocks(docs, id_col=id_col, text_col=text_col, byte_vocabulary=byte_vocabulary, piece_vocabulary=piece_vocabulary, digest=digest)
    pairs = stored(token_pairs(blocks), "token-pairs")
    places = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    places = places.select("of", "place", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"))
    totals = places.join(pairs, ["a", "b"]).select("of", "place", "links", "is_best")
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def weigh(block: pa.Table, totals: pa.Table) -> pa.Table:
        row = {name: block[name].combine_chunks() for name in block.column_names}
        place, links, best = (totals[c].to_numpy() for c in ("place", "links", "is_best"))
        of_place, best_place = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        of_place[place], best_place[place] = links, best
        size = 8 * row["n_held"][0].as_py()
        held, times = (np.frombuffer(pa.decompress(row[c][0].as_py(), size, "zstd"), np.int64) for c in ("held", "held_times"))
        document, pair = np.divmod(np.cumsum(held), max(len(place), 1))
        ids = row["id"].flatten()
        columns = {"id": ids, **{f: row[f].flatten() for f in figures[:4]}}
        for name, weight in (("n_best", best_place), ("count_sum", of_place)):
            sums = np.zeros(len(ids), np.int64)
            np.add.at(sums, document, weight[pair] * times)
            columns[name] = pa.array(sums)
        return pa.table({**columns, "groups": row["groups"].flatten()})

    id_type = blocks.schema["id"].dataType.elementType.simpleString()
    aligned = blocks.drop("pairs", "times").groupBy("block").cogroup(totals.groupBy("of"))
    result = aligned.applyInArrow(weigh, f"id {id_type}, {', '.join(f'{f} bigint' for f in figures)}, groups string")
    return result.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alignment of the whole ``documents`` table, with digests of the groups."""
    return align_tokens(documents(spark, sf_dir), digest=True).withColumnRenamed("groups", "groups_sha256")
