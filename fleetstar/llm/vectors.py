"""Near-duplicate embeddings through an inverted file with product quantisation.

Unit vectors are dealt to coarse lists, and what a list's centre leaves of a
vector is coded by one byte per subspace.  A vector is compared with the codes
of every list that can hold a partner: a vector within distance r of it lies in
another list only if the border between both lists is within r.  Distances to
codes come from lookup tables; a code can misjudge a distance by its own error
at most, so allowing for that error loses no pair.  What remains is decided by
the cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.components import components
from fleetstar.llm.tables import stored

SUBSPACES = 8
#: Vectors of one list that one task compares with as many others.
BLOCK = 2048
#: Distinct vectors of the largest label to a list on average, the fewest and most lists, and sampled vectors a list is fitted on.
LIST_SIZE, LISTS, FITTED_ON = 512, (32, 4096), 20
#: Vectors whose distances to all centres are held at once.
PLACED = 1024
#: Rounding of single-precision tables, allowed for on top of the code's error.
SLACK = 1e-3


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares, parts = np.einsum("ij,ij->i", centres, centres), range(0, len(points), PLACED)
    return np.concatenate([(squares - 2 * points[start : start + PLACED] @ centres.T).argmin(axis=1) for start in parts])


def _kmeans(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        owner = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        sizes = np.bincount(owner, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` in double precision, scaled to length 1 without overflow."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


@dataclass
class Quantiser:
    """List centres and, per subspace, the code words of residuals."""

    centres: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _kmeans(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        return cls(centres, [_kmeans(part, 256) for part in np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)])

    def encode(self, vectors: np.ndarray, of_list: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in a list, and how far each code is from its vector."""
        rest = vectors - self.centres[of_list]
        codes, error = np.empty((len(rest), len(self.words)), np.intp), np.zeros(len(rest))
        for s, part in enumerate(np.array_split(rest, len(self.words), axis=1)):
            codes[:, s] = _nearest(part, self.words[s])
            error += ((part - self.words[s][codes[:, s]]) ** 2).sum(axis=1)
        return codes, np.sqrt(error)

    def distances(self, queries: np.ndarray, codes: np.ndarray, of_list: int) -> np.ndarray:
        """Squared distance of each query to each coded vector of a list, summed from lookup tables."""
        rest = queries - self.centres[of_list]
        total = np.zeros((len(codes), len(queries)), np.float32)
        for s, part in enumerate(np.array_split(rest, len(self.words), axis=1)):
            words = self.words[s]
            table = (words**2).sum(axis=1)[:, None] + (part**2).sum(axis=1) - 2 * words @ part.T
            total += table.astype(np.float32)[codes[:, s]]
        return total.T

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the centres of all lists."""
        return np.stack([np.linalg.norm(self.centres - centre, axis=1) for centre in self.centres])

    def reach(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and a matrix of the lists whose border is within ``radius``."""
        far = np.einsum("ij,ij->i", self.centres, self.centres) - 2 * vectors @ self.centres.T
        own = far.argmin(axis=1)
        return own, far - far[np.arange(len(far)), own][:, None] <= 2 * radius * self.apart[own] + 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width)


def _partial_groups(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id reachable within a block of links, for its rows and its columns."""
    none = np.iinfo(np.int64).max
    while True:
        seen = left, right
        left = np.minimum(left, np.where(links, right, none).min(axis=1))
        right = np.minimum(right, np.where(links, left[:, None], none).min(axis=0))
        if np.array_equal(seen[0], left) and np.array_equal(seen[1], right):
            return left, right


def embedding_groups(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    lists: int | None = None,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (it is that smallest id).  Vectors that are null,
    empty or all zero, or hold a null or non-finite component, and rows without
    label link with nothing.  Vectors of different widths never link; each width
    has a quantiser of its own.  Other columns are ignored.  The number of lists
    grows with the largest label of a width, from 32 to 4,096, unless ``lists`` sets it.
    The quantisers are fitted on ``sample_rows`` vectors together, or on 20 a list
    where that is more; every vector is indexed and compared.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    known = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    known = stored(known, "distinct-vectors")
    largest = known.groupBy(F.size("vector").alias("width"), "label").count().groupBy("width").agg(F.max("count").alias("count"))
    sizes = {r["width"]: r["count"] for r in largest.collect()}
    if not sizes:
        return _labelled(rows, known.selectExpr("label", "vector", "0L links", "id component"), usable, id_col)
    quantisers = {}
    for width, size in sizes.items():
        count = lists or int(np.clip(size // LIST_SIZE, *LISTS))
        some = known.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").limit(max(sample_rows // len(sizes), FITTED_ON * count))
        quantisers[width] = Quantiser.fit(unit(np.stack(some.select("vector").toPandas()["vector"])), count)
    radius = float(np.sqrt(2 - 2 * min_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, PLACED) for whole in batches for start in range(0, whole.num_rows, PLACED)):
            of_width = batch["width"].to_numpy()
            for width in np.unique(of_width):
                some = batch.filter(pa.array(of_width == width))
                flat = some["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, width)
                own, near = quantisers[width].reach(unit(flat), radius)
                # A pair in two lists is found from the lower list; later both ends count it.
                near &= np.arange(near.shape[1]) >= own[:, None]
                packed = [v.tobytes() for v in flat]
                yield pa.RecordBatch.from_arrays(
                    [*(some[c] for c in ("id", "label", "width", "copies")), pa.array(packed, pa.binary()), pa.array(own.astype(np.int32)), pa.array([np.flatnonzero(n).astype(np.int32) for n in near], pa.list_(pa.int32()))],
                    ["id", "label", "width", "copies", "vector", "own", "near"],
                )

    kinds = {c: known.schema[c].dataType.simpleString() for c in ("id", "label")}
    sized = known.withColumn("width", F.size("vector"))
    placed = sized.mapInArrow(place, f"id {kinds['id']}, label {kinds['label']}, width int, copies long, vector binary, own int, near array<int>")
    placed = stored(placed, "placed-vectors")
    block = ["label", "width", "list"]
    members = placed.groupBy("label", "width", F.col("own").alias("list")).agg(F.count("*").alias("members"))
    visits = placed.select("label", "width", F.explode("near").alias("list")).groupBy(*block).agg(F.count("*").alias("visitors"))
    parts = members.join(visits, block).select(*block, F.ceil(F.col("members") / BLOCK).alias("m"), F.ceil(F.col("visitors") / BLOCK).alias("v"))
    deal = F.xxhash64("id")
    inside = placed.withColumn("list", F.col("own")).join(parts, block)
    inside = inside.withColumn("part", F.pmod(deal, "m")).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("v") - 1)))
    asking = placed.withColumn("list", F.explode("near")).join(parts, block)
    asking = asking.withColumn("turn", F.pmod(deal, "v")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)))
    columns = [*block, "part", "turn", "id", "copies", "vector", "own"]
    both = inside.select(*columns, F.lit(True).alias("member")).union(asking.select(*columns, F.lit(False).alias("member")))

    def compare(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        ids, copies = table["id"].to_numpy().astype(np.int64), table["copies"].to_numpy()
        width, of_list = table["width"][0].as_py(), table["list"][0].as_py()
        exact, quantiser = unit(_matrix(table["vector"], width)), quantisers[width]
        x, y = np.flatnonzero(~member), np.flatnonzero(member)
        cross = table["own"].to_numpy()[x] != of_list
        codes, error = quantiser.encode(exact[y], of_list)
        within = (radius + error + SLACK) ** 2
        links = np.zeros((len(x), len(y)), bool)
        for start in range(0, len(x), 256):
            part = x[start : start + 256]
            close = quantiser.distances(exact[part], codes, of_list) <= within
            if (asked := np.flatnonzero(close.any(axis=1))).size:
                cosine = exact[part[asked]] @ exact[y].T
                links[start + asked] = close[asked] & (cosine >= min_cosine) & (ids[part[asked]][:, None] != ids[y])
        a, b = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        links = links[np.ix_(a, b)]
        if not links.size:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        left, right = _partial_groups(links, ids[x[a]], ids[y[b]])
        return pa.table({
            "id": np.concatenate([ids[x[a]], ids[y[b]]]),
            "links": np.concatenate([links @ copies[y[b]], (links & cross[a][:, None]).T @ copies[x[a]]]),
            "root": np.concatenate([left, right]),
        })

    # Dealt anew by all five, or else the joins above would leave every part of a long list to one task.
    blocks = both.repartition(*block, "part", "turn").groupBy(*block, "part", "turn")
    found = stored(blocks.applyInArrow(compare, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    classes = known.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return _labelled(rows, classes, usable, id_col)


def _labelled(rows: DataFrame, classes: DataFrame, usable: Column, id_col: str) -> DataFrame:
    found = rows.where(usable).join(classes, ["label", "vector"], "left")
    rest = rows.where(~F.coalesce(usable, F.lit(False))).withColumn("links", F.lit(0).cast("long")).withColumn("component", F.col("id"))
    columns = [F.col("id").alias(id_col), F.col("links").cast("long").alias("n_links"), F.col("component").cast("long").alias("component_id")]
    return found.select(*columns).union(rest.select(*columns)).withColumn("kept", F.col(id_col) == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table within each label, at cosine 0.98."""
    return embedding_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
