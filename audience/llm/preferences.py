"""Preference pairs for training: one prompt, two completions and what to learn of them.

A chosen and a rejected conversation usually begin alike. Their longest common run of
turns is rendered once as the prompt; what follows it in each is a completion, of which
only the assistant's own words and their end mark carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def gather_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, turns)``: each conversation's turns as an array of (role, text), in order.

    Repeated rows count once; turns with equal numbers are ordered by role and text. A
    null role or text is empty. Rows with a null key are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    return gathered.withColumn("turns", F.expr("transform(turns, t -> named_struct('role', t.role, 'text', t.text))"))


def _opening(role: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(TURN_END))), "")


def _learned(turns: Column, role: str) -> Column:
    """(start, end) in the rendered text of each part that carries loss, in code points."""

    def extended(seen: Column, turn: Column) -> Column:
        start = seen["length"] + F.length(_opening(turn["role"]))
        end = start + F.length(turn["text"]) + len(TURN_END)
        own = F.when(turn["role"] == role, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start:int,end:int>>")
        )
        return F.struct(end.alias("length"), F.concat(seen["spans"], own).alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, nothing, extended, lambda seen: seen["spans"])


def format_preferences(pairs: DataFrame, key: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected", role: str = LEARNED_ROLE) -> DataFrame:
    """One row per row of ``pairs``, whose two conversations are arrays of (role, text).

    Columns: ``key``; ``prompt_turns`` and ``prompt``, the common turns; ``chosen`` and
    ``rejected``, the rendered rest of each; ``chosen_learned`` and ``rejected_learned``,
    the (start, end) of the parts of each completion that carry loss; and ``usable``,
    whether both completions have such a part. Equal conversations have empty
    completions, as has one that the other continues. A null conversation is empty.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select(F.col(key), F.coalesce(chosen, none).alias("_c"), F.coalesce(rejected, none).alias("_r"))
    # a conversation that has ended differs from one that goes on
    same = F.zip_with("_c", "_r", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False).cast("int")
    rows = rows.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("_c")))
    rest = [F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0))) for c in ("_c", "_r")]
    rows = rows.select(key, "prompt_turns", F.slice("_c", F.lit(1), F.col("prompt_turns")).alias("_p"), rest[0].alias("_c"), rest[1].alias("_r"))
    return rows.select(
        key, "prompt_turns", _rendered(F.col("_p")).alias("prompt"),
        _rendered(F.col("_c")).alias("chosen"), _rendered(F.col("_r")).alias("rejected"),
        _learned(F.col("_c"), role).alias("chosen_learned"), _learned(F.col("_r"), role).alias("rejected_learned"),
    ).withColumn("usable", (F.size("chosen_learned") > 0) & (F.size("rejected_learned") > 0))
