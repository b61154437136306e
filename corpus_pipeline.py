"""From raw documents to packed training sequences.

Each stage takes what the one before has kept and returns documents with the
same columns; the last returns sequences.  ``run`` writes every stage's result
to the shared folder and continues from there, so a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.mixing import draw_mix
from fleetstar.llm.packing import pack_documents
from fleetstar.llm.secrets import redact_secrets
from fleetstar.llm.simhash import without_near_duplicates
from fleetstar.llm.tables import documents, stored
from fleetstar.llm.toxicity import learnt_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the model learnt from ``labels`` finds toxic."""
    return learnt_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).without_toxic(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; documents all stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mix into training sequences of token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    result = documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stored(stage(spark, result, sf_dir), name.replace(" ", "-"))
    return result
