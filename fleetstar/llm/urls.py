"""Allowing and blocking web addresses by a rule list of any length.

The list becomes files of entries sorted by a 64-bit hash.  Every executor fetches
them once and maps them into memory, so all its Python workers share one copy and
a batch of addresses is looked up by one binary search.  An entry counts only if
its full text equals what was looked up; equal hashes alone never decide.

A rule is a host followed by the beginning of a path.  Each host with rules also
has an entry that tells how long its paths are, so an address is only cut where a
rule of its host, or of a domain above it, could end.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.tables import stored

#: Entries in one file of the sorted list.
ENTRIES = 4_000_000
SEED = 42  # That of Spark's xxhash64.

#: What a crawl of multilingual pages takes: rules as host and path with their verdicts.
DEFAULT_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

class SortedEntries:
    """Entries sorted by the hash of their text, as Arrow columns ``hash``, ``entry``, ``verdict`` and ``lengths``."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()
        self.hashes = self.table["hash"].chunk(0).to_numpy() if len(table) else np.zeros(0, np.int64)

    def find(self, texts: Sequence[bytes], hashes: np.ndarray) -> np.ndarray:
        """The row of each text, or -1."""
        at = np.searchsorted(self.hashes, hashes)
        rows = np.full(len(texts), -1)
        open_ = np.flatnonzero(at < len(self.hashes))
        while len(open_):
            open_ = open_[self.hashes[at[open_]] == hashes[open_]]
            equal = np.array([e == texts[i] for i, e in zip(open_, self.table["entry"].take(pa.array(at[open_])).to_pylist(), strict=True)], bool)
            rows[open_[equal]] = at[open_[equal]]
            # Another entry may share the hash.
            open_ = open_[~equal]
            at[open_] += 1
            open_ = open_[at[open_] < len(self.hashes)]
        return rows


@lru_cache(maxsize=1)
def _mapped(names: tuple[str, ...]) -> list[SortedEntries]:
    """This executor's copy of the list, mapped into memory; the first worker lays it out."""
    parts = []
    for name in names:
        source = SparkFiles.get(name)
        if not os.path.exists(f"{source}.arrow"):
            draft = f"{source}.{os.getpid()}"
            table = pq.read_table(source).combine_chunks()
            with pa.OSFile(draft, "wb") as file, pa.ipc.new_file(file, table.schema) as writer:
                writer.write_table(table)
            os.replace(draft, f"{source}.arrow")
        parts.append(SortedEntries(pa.ipc.open_file(pa.memory_map(f"{source}.arrow")).read_all()))
    return parts


def _looked_up(parts: list[SortedEntries], texts: list[bytes], column: str) -> list:
    """What ``column`` holds for each text, or None."""
    hashes = np.array([xxhash.xxh64_intdigest(t, SEED) for t in texts], np.uint64).view(np.int64)
    found: list = [None] * len(texts)
    for part in parts:
        rows = part.find(texts, hashes)
        hit = np.flatnonzero(rows >= 0)
        for i, value in zip(hit, part.table[column].take(pa.array(rows[hit])).to_pylist(), strict=True):
            found[i] = value
    return found


def judge(parts: list[SortedEntries], hosts: Sequence[str], paths: Sequence[str]) -> list[tuple[str | None, str | None]]:
    """The longest fitting rule of each address and its verdict."""
    domains: dict[str, list[str]] = {}
    for host in set(hosts):
        labels = host.split(".")
        domains[host] = [".".join(labels[i:]) for i in range(len(labels))]
    names = sorted({d for above in domains.values() for d in above})
    lengths = dict(zip(names, _looked_up(parts, [n.encode() for n in names], "lengths"), strict=True))
    candidates, ends = [], [0]
    for host, path in zip(hosts, paths, strict=True):
        fitting = {(len(d) + n, len(d), d + path[:n]) for d in domains[host] for n in lengths[d] or () if n <= len(path)}
        candidates += [rule for _, _, rule in sorted(fitting, reverse=True)]
        ends.append(len(candidates))
    distinct = sorted(set(candidates))
    verdicts = dict(zip(distinct, _looked_up(parts, [c.encode() for c in distinct], "verdict"), strict=True))
    return [next(((c, verdicts[c]) for c in candidates[start:end] if verdicts[c]), (None, None)) for start, end in pairwise(ends)]


def url_judge(rules: DataFrame, *, otherwise: str = "allow") -> Callable[[Column], Column]:
    """A function that turns a column of addresses into a struct of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule``, a host followed by the beginning of a path
    (``example.com/en/``), and ``verdict``.  A rule fits its host and all hosts
    below it if the path begins as the rule's does.  The longest fitting rule
    decides, of equally long ones that with the longer host; without any, the
    address is not listed and gets the verdict ``otherwise``.  Where a rule is
    listed twice, the greater verdict holds, so ``block`` before ``allow``.  Rules
    or verdicts that are null or empty are left out.

    The host reaches from the first ``://`` to a slash, question mark or hash sign,
    with A-Z in lower case; the path from there to a question mark or hash sign.
    An address that is null or has no ``://`` has neither, and no rule fits it.
    """
    spark = rules.sparkSession
    host = F.substring_index("rule", "/", 1)
    listed = rules.select("rule", "verdict").where("rule != '' and verdict != ''")
    lowered = F.concat(_lower(host), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)"))
    entries = listed.select(F.explode(F.array(
        F.struct(lowered.alias("entry"), F.col("verdict"), F.lit(None).cast("int").alias("length")),
        F.struct(_lower(host).alias("entry"), F.lit(None).cast("string").alias("verdict"), (F.length("rule") - F.length(host)).alias("length")),
    )).alias("e")).select("e.*")
    entries = entries.groupBy("entry").agg(F.max("verdict").alias("verdict"), F.collect_set("length").alias("lengths"))
    entries = entries.select(F.xxhash64("entry").alias("hash"), F.col("entry").cast("binary").alias("entry"), "verdict", "lengths")
    files = max(1, -(-2 * listed.count() // ENTRIES))
    index = stored(entries.repartitionByRange(files, "hash").sortWithinPartitions("hash"), "url-rules")
    names = []
    for file in index.inputFiles():
        spark.sparkContext.addFile(file)
        names.append(os.path.basename(file))
    names = tuple(names)

    @F.arrow_udf("struct<rule string, verdict string>")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = judge(_mapped(names), hosts.to_pylist(), paths.to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    def judged(url: Column) -> Column:
        place = r"(?s)^.*?://([^/?#]*)([^?#]*)"
        host, path = _lower(F.coalesce(F.regexp_extract(url, place, 1), F.lit(""))), F.coalesce(F.regexp_extract(url, place, 2), F.lit(""))
        decision = decide(host, path)
        return F.struct(host.alias("host"), path.alias("path"), decision["rule"].alias("rule"), F.coalesce(decision["verdict"], F.lit(otherwise)).alias("verdict"))

    return judged


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def allowed_pages(pages: DataFrame, rules: DataFrame, *, url_col: str = "url") -> DataFrame:
    """The rows of ``pages``, all columns, whose address is not blocked."""
    return pages.where(url_judge(rules)(F.col(url_col))["verdict"] != "block")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every address in the ``pages`` table under ``DEFAULT_RULES``."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", url_judge(rules)(F.col("url")).alias("judged")).select("page_id", "judged.*")
