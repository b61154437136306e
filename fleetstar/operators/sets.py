"""Set-valued attributes: group members by their exact set.

Each owner's members are gathered into a sorted array (the set's signature),
distinct signatures become groups numbered in signature order, and owners are
linked to their group by joining on the signature.  Signatures stay small
(one owner's members), so the grouping shuffles compact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.keys import assign_keys


def member_sets(pairs: DataFrame, owner: str, member: str) -> DataFrame:
    """``(owner, members)`` with the sorted distinct members of each owner."""
    return pairs.groupBy(owner).agg(F.array_sort(F.collect_set(member)).alias("members"))


def number_sets(sets: DataFrame, key: str) -> DataFrame:
    """``(key, members)``: distinct sets numbered 1..g in element-wise array order."""
    distinct = sets.select("members").distinct()
    return assign_keys(distinct, ["members"], key)
