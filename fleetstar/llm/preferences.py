"""Formatting preference pairs for training: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opens and closes a turn, with the role after the opening.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render(role: Column, text: Column) -> Column:
    """A turn in the chat template; markers inside its role or text are broken up so that they cannot open a turn."""
    role, text = (F.replace(F.coalesce(part, F.lit("")), F.lit("<|"), F.lit("< |")) for part in (role, text))
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(f"{CLOSE}\n"))


def format_preferences(
    turns: DataFrame,
    *,
    pair_col: str = "pair_id",
    side_col: str = "side",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """Split pairs of a chosen and a rejected conversation into prompt and completions.

    ``turns`` has one row per turn with its pair, ``side`` ('chosen' or
    'rejected'), number, role and text.  The longest run of first turns that
    both sides share is the prompt and comes once; the rest of each side is its
    completion.  Returns one row per rendered turn: the pair, ``part`` ('prompt',
    'chosen' or 'rejected'), the turn's number, ``text`` in the chat template and
    ``trained``, true for what the loss counts: turns of ``trained_role`` in a
    completion.  Joined in order of turn, a part is the text to train on.

    Rows repeated exactly count once; different rows under one number are all
    kept, and are shared only if both sides have the same ones.  A null number
    comes after all others, as does whatever follows a turn that only one side
    has.  Null roles and texts are rendered empty.  Rows of another side, or
    none, are left out.  A pair with one side has no prompt; one with equal sides
    is all prompt.  Other columns are ignored.

    Turns are never gathered by pair, so one pair may hold most of the table.
    """
    rows = turns.select(
        F.col(pair_col).alias("pair"), F.col(side_col).alias("part"), F.coalesce(F.col(turn_col).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"),
    ).where(F.col("part").isin("chosen", "rejected")).distinct()
    # A turn is shared if every row of it is on both sides; this needs counts, not the texts themselves.
    once = rows.groupBy("pair", "place", F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})).alias("content")).agg(F.count("*").alias("sides"))
    own = once.groupBy("pair").agg(F.min(F.when(F.col("sides") < 2, F.col("place"))).alias("parting")).withColumnRenamed("pair", "of")
    known = rows.join(own, F.col("pair").eqNullSafe(F.col("of")))
    shared = F.col("parting").isNull() | (F.col("place") < F.col("parting"))
    kept = known.where(~shared | (F.col("part") == "chosen"))
    return kept.select(
        F.col("pair").alias(pair_col), F.when(shared, "prompt").otherwise(F.col("part")).alias("part"), F.col("turn").alias(turn_col),
        render(F.col("role"), F.col("text")).alias("text"), (~shared & F.coalesce(F.col("role") == trained_role, F.lit(False))).alias("trained"),
    )
