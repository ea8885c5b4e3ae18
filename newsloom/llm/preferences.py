"""Preference pairs as one shared prompt and two completions with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn's text; ``{role}`` gives way to the role.
BEGIN, END = "<|{role}|>\n", "<|end|>\n"


def _part(value: Column, field: str) -> Column:
    return F.coalesce(value[field], F.lit(""))


def _header(turn: Column) -> Column:
    before, after = BEGIN.split("{role}")
    return F.concat(F.lit(before), _part(turn, "role"), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(_part(turn, "text"), F.lit(END))


def _completion(turns: Column, shared: Column, trained_role: str) -> Column:
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(turn).alias("text"), (_part(turn, "role") == trained_role).alias("trained")))))


def preference_pairs(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(pair_id, prompt_turns, prompt, chosen, rejected, differs)`` for each pair.

    ``pairs`` has ``pair_id`` and two conversations, ``chosen`` and
    ``rejected``, as arrays of ``(role, text)``. The longest run of equal
    turns at their start is rendered once, as ``prompt``. What follows is
    rendered for each side as segments of ``(text, trained)``; joined, they
    give the completion, and only the trained ones (what ``trained_role``
    says, with the end mark) count in a loss.

    Null conversations count as empty, null roles and texts as empty strings
    that equal only each other. ``differs`` is false for two equal
    conversations, which hold no preference. Rows may repeat; each pair is
    rendered in its own row, without a shuffle. Other columns are ignored.
    """
    turns = "array<struct<role:string,text:string>>"
    sides = pairs.select("pair_id", *(F.coalesce(
        F.transform(side, lambda t: F.struct(_part(t, "role").alias("role"), _part(t, "text").alias("text"))),
        F.array().cast(turns)).alias(side) for side in ("chosen", "rejected")))
    # The shorter side is filled up with nulls, which equal no turn.
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(equal, F.lit(False)).cast("int")
    counted = sides.withColumn("prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t)))
    return counted.select(
        "pair_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"),
        *(_completion(F.col(side), F.col("prompt_turns"), trained_role).alias(side) for side in ("chosen", "rejected")),
        (~F.col("chosen").eqNullSafe(F.col("rejected"))).alias("differs"))
