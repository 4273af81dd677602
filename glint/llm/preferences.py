"""Preference pairs for training: one shared prompt, and the chosen and the rejected completion.

Both conversations of a pair usually begin with the same turns. The longest common prefix of turns is rendered
once as the prompt; the turns after it are the two completions. Each completion comes with the places of its
assistant texts, since only those count in the loss.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|", "|>\n"
TURN_CLOSE = "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_CLOSE))), "")


def _learned(turns: Column) -> Column:
    """(start, length) in characters of each assistant text in the rendered turns."""
    spans = "array<struct<start:int,length:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        own = F.when(turn["role"] == "assistant", F.array(F.struct(begin.alias("start"), F.length(turn["text"]).alias("length")))).otherwise(F.array().cast(spans))
        return F.struct((begin + F.length(turn["text"]) + len(TURN_CLOSE)).alias("at"), F.concat(state["spans"], own).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", chosen_col: str = "is_chosen", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per pair: prompt, chosen, rejected, chosen_spans, rejected_spans and n_shared_turns.

    ``turns`` holds the turns of both conversations of every pair. Turns are equal if their number, role and text
    are. Roles are trimmed and lower-cased; a NULL role is ``user`` and a NULL text is empty. If a turn number
    repeats in a conversation, the greatest (role, text) counts, so repeated rows change nothing. A missing
    conversation is an empty one, and equal conversations leave two empty completions. Turns without a number
    or a pair are left out.
    """
    role = F.coalesce(F.nullif(F.lower(F.trim(F.col(role_col))), F.lit("")), F.lit("user"))
    turn = F.struct(role.alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sides = (turns.where(F.col(pair_col).isNotNull() & F.col(turn_col).isNotNull() & F.col(chosen_col).isNotNull())
             .select(F.col(pair_col).alias("pair"), F.col(turn_col).alias("number"), F.col(chosen_col).cast("boolean").alias("good"), turn.alias("said"))
             .groupBy("pair", "number").agg(F.max(F.when(F.col("good"), F.col("said"))).alias("yes"),
                                            F.max(F.when(~F.col("good"), F.col("said"))).alias("no")))
    # A pair is one output row, so its turns meet in one place.
    pairs = sides.groupBy("pair").agg(F.array_sort(F.collect_list(F.struct("number", "yes", "no"))).alias("both"))
    shared = F.coalesce(F.array_position(F.transform("both", lambda t: ~t["yes"].eqNullSafe(t["no"])), True), F.lit(0))
    pairs = pairs.withColumn("n", F.when(shared == 0, F.size("both")).otherwise(shared - 1).cast("int"))

    def after(side: str) -> Column:
        return F.filter(F.transform(F.filter("both", lambda t, i: i >= F.col("n")), lambda t: t[side]), lambda s: s.isNotNull())

    pairs = pairs.select("pair", "n", F.transform(F.slice("both", F.lit(1), F.col("n")), lambda t: t["yes"]).alias("prompt"),
                         after("yes").alias("yes"), after("no").alias("no"))
    return pairs.select(F.col("pair").alias(pair_col), _render(F.col("prompt")).alias("prompt"), _render(F.col("yes")).alias("chosen"),
                        _render(F.col("no")).alias("rejected"), _learned(F.col("yes")).alias("chosen_spans"),
                        _learned(F.col("no")).alias("rejected_spans"), F.col("n").alias("n_shared_turns"))
