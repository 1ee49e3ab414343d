"""Chat formatting of preference pairs for training.

A pair holds two conversations, one chosen over the other, that usually begin alike. Their longest
common prefix of turns is rendered once, as the prompt; what follows it is the completion of each side.
Only the assistant's words in a completion count for the loss.

Everything stays a row per turn, so a conversation of any length spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"

SIDES = ("chosen", "rejected")


def _header(role: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render preference pairs given as turns: pair_id, side ('chosen' or 'rejected'), turn, role, text.

    One row per rendered turn: `part` is 'prompt' for a turn that both sides share, else its side;
    `rendered` is its text with role markers; the characters from `loss_start` up to `loss_end` of it count
    for the loss, none where both are 0. A part's text is its rows' `rendered` in the order of `turn` and, where
    different turns have the same number, of `rendered`.

    Two turns are the same if turn, role and text are equal, nulls included; given twice for a side, they are one.
    Of different turns with the number where the sides part, those that both hold still belong to the prompt. Turns
    without number have no place in a text: they form parts of their own, 'unnumbered' where both sides hold them, else
    'unnumbered_chosen' or 'unnumbered_rejected', and don't count for the loss. Null roles render as 'user' and null
    texts as empty. A side without turns leaves the other without prompt. Rows of another side, or without pair,
    can't be placed and give nothing; extra columns are ignored.
    """
    placed = turns.where(F.col("side").isin(*SIDES) & F.col("pair_id").isNotNull())
    # One row per different turn with the sides that hold it: partial results meet by the turn, never by pair alone.
    both = placed.groupBy("pair_id", "turn", "role", "text").agg(*(F.max(F.col("side") == s).alias(s) for s in SIDES))
    forks = both.where("chosen != rejected and turn is not null").groupBy("pair_id").agg(F.min("turn").alias("fork"))
    known = both.join(forks, "pair_id", "left")
    held_by_both = F.col("chosen") & F.col("rejected")
    sides = F.array_compact(F.array(*(F.when(F.col(s), F.lit(s)) for s in SIDES)))
    parts = (
        F.when(F.col("turn").isNull() & held_by_both, F.array(F.lit("unnumbered")))
        .when(F.col("turn").isNull(), F.transform(sides, lambda side: F.concat(F.lit("unnumbered_"), side)))
        .when(held_by_both & (F.col("fork").isNull() | (F.col("turn") <= F.col("fork"))), F.array(F.lit("prompt")))
        .otherwise(sides)
    )
    rows = known.select("pair_id", "turn", "role", "text", F.explode(parts).alias("part"))
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    counts = F.col("part").isin(*SIDES) & (role == "assistant")
    start = F.length(_header(role))
    return rows.select(
        "pair_id", "part", "turn", F.concat(_header(role), text, F.lit(CLOSING)).alias("rendered"),
        F.when(counts, start).otherwise(0).alias("loss_start"),
        F.when(counts, start + F.length(text) + len(CLOSING) - 1).otherwise(0).alias("loss_end"),
    )
