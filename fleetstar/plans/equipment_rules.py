"""Which equipment goes together in rented cars: frequent item sets and the rules between their items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.lineage import cut_lineage
from fleetstar.operators.sets import member_sets
from fleetstar.plans import loads, model
from fleetstar.plans.common import as_sources
from fleetstar.sources.tables import Sources


def rented_sets(src: Sources) -> DataFrame:
    """Each distinct equipment set (``members``, sorted) with the number of rentals of cars that have it."""
    per_car = model.rentals(src).groupBy("inventory_id").agg(F.count("*").alias("n"))
    sets = member_sets(loads.fitted_pairs(src), "inventory_id", "equipment_id")
    return per_car.join(sets, "inventory_id").groupBy("members").agg(F.sum("n").alias("baskets"))


def frequent_sets(sets: DataFrame, least: float) -> DataFrame:
    """All item sets (``items``, sorted) held by at least ``least`` baskets, with that number.

    Sets grow by one item a round.  A set can only be frequent if the set without
    its last item is, so only those are extended.
    """
    sets = cut_lineage(sets)
    found, held = [], sets.select("members", "baskets", F.array().cast("array<bigint>").alias("items"))
    while True:
        later = F.filter("members", lambda m: F.coalesce(m > F.array_max("items"), F.lit(True)))
        grown = held.select("members", "baskets", "items", F.explode(later).alias("item")).withColumn("items", F.concat("items", F.array("item"))).drop("item")
        frequent = cut_lineage(grown.groupBy("items").agg(F.sum("baskets").alias("n")).where(F.col("n") >= least))
        if frequent.isEmpty():
            break
        found.append(frequent)
        held = cut_lineage(grown.join(frequent, "items", "left_semi").select("members", "baskets", "items"))
    return reduce(DataFrame.unionByName, found, sets.sparkSession.createDataFrame([], "items array<bigint>, n bigint"))


def item_rules(sets: DataFrame, support: float = 0.01) -> DataFrame:
    """Rules from some items to one more, for all item sets in at least the share ``support`` of the baskets."""
    total = sets.agg(F.sum("baskets")).first()[0] or 0
    # Half a basket less makes up for rounding of the product.
    least = next(n for n in range(int(support * total), int(support * total) + 3) if n >= support * total - 1e-9)
    frequent = cut_lineage(frequent_sets(sets, max(least, 1)))
    rules = frequent.where(F.size("items") > 1).select("items", F.col("n").alias("baskets"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("_from", F.array_remove("items", F.col("consequent"))).withColumn("_to", F.array("consequent"))
    for side, name in (("_from", "_n_from"), ("_to", "_n_to")):
        rules = rules.join(frequent.select(F.col("items").alias(side), F.col("n").alias(name)), side)
    return rules.select(
        F.array_join(F.col("_from").cast("array<string>"), ",").alias("antecedent"), "consequent", "baskets",
        (F.col("baskets") / total).alias("support"), (F.col("baskets") / F.col("_n_from")).alias("confidence"),
        (F.col("baskets") / F.col("_n_from") / (F.col("_n_to") / total)).alias("lift"),
    )


def equipment_rules(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rules between the equipment items of rented cars that hold in at least 1% of their rentals."""
    return item_rules(rented_sets(as_sources(spark, source)))
