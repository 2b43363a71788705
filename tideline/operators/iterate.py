"""Iterative application of a step until rows leave the loop.

Each round applies ``step`` to the rows still looping; rows whose new value
no longer satisfies ``loop_while`` leave with their value and round count,
the rest go round again. Rounds run in passes: one pass applies up to
``rounds_per_pass`` rounds as consecutive projections inside a single stage
(a row that has left is carried along unchanged), then checkpoints the
result to the session's checkpoint folder. The plan and the lineage therefore
stay one pass deep however many rounds run, a lost executor recomputes at
most one pass, and only rows still looping enter the next pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import checkpointed

ACTIVE = "_looping"


def _round(df: DataFrame, value: str, step, loop_while) -> DataFrame:
    """One round: step the looping rows and decide whether they loop again."""
    active = F.col(ACTIVE)
    stepped = df.select(
        *[c for c in df.columns if c not in (value, "rounds")],
        F.when(active, step(F.col(value))).otherwise(F.col(value)).alias(value),
        F.when(active, F.col("rounds") + F.lit(1)).otherwise(F.col("rounds")).alias("rounds"),
    )
    again = F.col(ACTIVE) & F.coalesce(loop_while(F.col(value)), F.lit(False))
    return stepped.withColumn(ACTIVE, again)


def iterate(
    df: DataFrame,
    value: str,
    step: Callable[[Column], Column],
    loop_while: Callable[[Column], Column],
    *,
    rounds_per_pass: int = 32,
    max_rounds: int | None = None,
) -> DataFrame:
    """All rows of ``df`` with ``value`` replaced by the value that left the loop.

    Adds ``rounds``, the number of steps applied (at least 1). With
    ``max_rounds``, raises when rows are still looping after so many rounds
    rather than returning a partial result.
    """
    current = df.withColumn("rounds", F.lit(0)).withColumn(ACTIVE, F.lit(True))
    done: list[DataFrame] = []
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        for _ in range(rounds_per_pass):
            current = _round(current, value, step, loop_while)
        rounds += rounds_per_pass
        current = checkpointed(current)
        done.append(current.where(~F.col(ACTIVE)).drop(ACTIVE))
        current = current.where(F.col(ACTIVE))
        if current.isEmpty():
            return reduce(DataFrame.unionByName, done)
    raise RuntimeError(f"rows still looping after {max_rounds} rounds")
