"""Toxicity scores by weak supervision: many simple voters, one label model, one classifier.

A voter is a word, or the start of several words; it votes where it occurs.
Voters come from a lexicon and from labelled documents.  A generative model with a
hidden label explains their votes on a sample: how often each voter fires on
toxic and on clean documents, and which voters only repeat each other.  The
labels it infers, with their doubt, train a logistic classifier, whose weights
then score every document in one scan.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.tables import documents, stored

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Insults in common use.
LEXICON = (
    "asshole", "bastard", "bitch", "clown", "cunt", "degenerate", "disgusting", "dumbass", "freak", "idiot", "imbecile", "loser",
    "moron", "pathetic", "pig", "retard", "scum", "slut", "stupid", "trash", "vermin", "whore", "worthless",
)
#: Words, and the lengths of word starts that can become voters.
WORDS, STEMS = re.compile(r"[^\W\d_]+"), (4, 5, 6, 7)
#: Least share of toxic documents in which a learnt voter fires, and of its documents that are toxic.
MIN_SHARE, MIN_PRECISION, MIN_DOCUMENTS = 0.01, 0.95, 5

#: A word with 0, or the start of that many different words.
Voter = tuple[str, int]


def possible_voters(text: str) -> Iterator[Voter]:
    """Every voter that would fire on a text."""
    words = set(WORDS.findall(text.lower()))
    yield from ((w, 0) for w in words)
    for length in STEMS:
        for stem, count in Counter(w[:length] for w in words if len(w) >= length).items():
            yield from ((stem, need) for need in range(1, min(count, 3) + 1))


class Panel:
    """The voters, ready to vote on texts."""

    def __init__(self, voters: Sequence[Voter]):
        self.voters = list(voters)
        self.by_start: dict[str, list[int]] = {}
        for i, (term, _) in enumerate(voters):
            self.by_start.setdefault(term[:4], []).append(i)

    def fires(self, text: str | None) -> list[int]:
        """Places of the voters that fire on a text; none on a null one."""
        words = [w for w in set(WORDS.findall((text or "").lower())) if w[:4] in self.by_start]
        fired = []
        for i in {i for w in words for i in self.by_start[w[:4]]}:
            term, need = self.voters[i]
            if term in words if need == 0 else sum(w.startswith(term) for w in words) >= need:
                fired.append(i)
        return fired


def mine_voters(labelled: DataFrame) -> list[Voter]:
    """Voters typical of toxic documents, from rows (text, toxic).

    Equal texts count once, so that copies don't make a pattern.
    Candidates come from the toxic documents alone; the others then count them.
    """
    rows = labelled.dropDuplicates(["toxic", "digest"])
    toxic = rows.where("toxic = 1").count()
    least = max(MIN_DOCUMENTS, MIN_SHARE * toxic)

    def counts(keep: set[Voter] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter[Voter] = Counter()
            for batch in batches:
                for text in batch["text"].to_pylist():
                    seen.update(v for v in possible_voters(text) if keep is None or v in keep)
            terms, needs = zip(*seen, strict=True) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(needs, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["term", "need", "documents"])

        return count

    def tally(part: DataFrame, keep: set[Voter] | None, at_least: float) -> dict[Voter, int]:
        found = part.select("text").mapInArrow(counts(keep), "term string, need int, documents long")
        found = found.groupBy("term", "need").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= at_least)
        return {(r["term"], r["need"]): r["documents"] for r in found.collect()}

    hits = tally(rows.where("toxic = 1"), None, least)
    misses = tally(rows.where("toxic = 0"), set(hits), 1)
    good = [v for v, n in hits.items() if n >= MIN_PRECISION * (n + misses.get(v, 0))]
    # A voter that fires wherever another does, and on no more documents, adds nothing.
    good.sort(key=lambda v: (-hits[v], v))
    kept: list[Voter] = []
    for term, need in good:
        if not any(term.startswith(other) and asked == 1 for other, asked in kept):
            kept.append((term, need))
    return kept


def label_model(fired: np.ndarray, annotated: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Chance of a toxic document in each row of votes, by expectation maximisation.

    The annotators' labels are one more voter, as fallible as the others, and the
    model starts from them.  A voter that doesn't fire abstains; only the silence
    of all counts.  A voter counts the less the more its votes are correlated
    with others' beyond what the hidden label explains, so repeated evidence is
    not counted twice.
    """
    silent = ~fired.any(axis=1)
    votes = np.column_stack([fired, silent, annotated, 1 - annotated]).astype(float)
    guess = np.where(annotated > 0, 0.95, 0.02)
    for _ in range(rounds):
        rates, correlated = [], np.zeros((votes.shape[1],) * 2)
        for weight in (guess, 1 - guess):
            rate = (weight @ votes + 0.05) / (weight.sum() + 0.1)
            rest = (votes - rate) * np.sqrt(weight)[:, None]
            shared = rest.T @ rest
            scale = np.sqrt(np.maximum(np.diag(shared), 1e-9))
            correlated += np.maximum(shared / scale / scale[:, None], 0) * weight.mean()
            rates.append(rate)
        own = 1 / np.maximum(correlated.sum(axis=1), 1)
        odds = np.log(guess.mean() / (1 - guess.mean())) + votes @ (own * np.log(rates[0] / rates[1]))
        guess = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return guess


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights, intercept last, of a logistic classifier for soft labels, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with their weights in the classifier."""

    voters: list[Voter]
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row (id, ``score``) per document: the chance that its whole text is toxic.

        A null or empty text gets the chance of a text on which no voter fires.
        """
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        panel, weights, intercept = Panel(self.voters), self.weights, self.intercept

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                odds = np.array([intercept + sum(weights[i] for i in panel.fires(t.as_py())) for t in batch["text"]], float)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["id", "score"])

        return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)

    def without_toxic(self, docs: DataFrame, text_col: str = "text", threshold: float = TOXIC) -> DataFrame:
        """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
        panel, weights, intercept = Panel(self.voters), self.weights, self.intercept
        most = float(np.log(threshold / (1 - threshold)))

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = batch.column(place)
                yield batch.filter(pa.array([intercept + sum(weights[i] for i in panel.fires(t.as_py())) < most for t in text], pa.bool_()))

        place = docs.columns.index(text_col)
        # Numbered columns, as names with a dot would not be found.
        plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
        return plain.mapInArrow(kept, plain.schema).toDF(*docs.columns)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 20_000
) -> ToxicityModel:
    """Fit the model on the documents of ``sample_rows`` labels at most.

    Rows without id, text or label are ignored, as are other columns.  Without
    labelled documents the lexicon votes alone.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.md5(text_col).alias("digest")).dropna()
    # The sample's size is bounded, so it can go to every task.
    rows = stored(texts.join(F.broadcast(known), "id").repartition("id"), "labelled-sample")
    voters = list(dict.fromkeys([*((w, 0) for w in LEXICON), *mine_voters(rows)]))
    panel = Panel(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([panel.fires(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))], ["toxic", "votes"])

    found = rows.select("toxic", "text").mapInArrow(vote, "toxic int, votes array<int>").toPandas()
    # One made-up toxic document per voter of the lexicon stands for what the sample lacks.
    known = len(LEXICON)
    fired = np.zeros((len(found) + known + 1, len(voters)), bool)
    for row, votes in enumerate(found["votes"]):
        fired[row, votes] = True
    fired[len(found) + np.arange(known), np.arange(known)] = True
    toxic = np.concatenate([found["toxic"].to_numpy(float), np.ones(known), [0]])
    weights = fit_logistic(fired, label_model(fired, toxic))
    return ToxicityModel(voters, weights[:-1].tolist(), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learnt_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learnt from the labels of documents that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from two thirds of ``labels``; 0.7 and more counts as toxic."""
    docs = documents(spark, sf_dir)
    scores = learnt_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
