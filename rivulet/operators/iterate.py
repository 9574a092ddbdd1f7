"""Iteration: apply a table-to-table step a fixed number of times, or loop
per row until a condition fails.

Each round is a DataFrame transformation; the plan grows with every round,
so lineage is cut every ``checkpoint_every`` rounds with a reliable
checkpoint (written below ``spark.checkpoint.dir``), which also lets a lost
executor recover from the last cut instead of from the first round.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int,
            checkpoint_every: int | None = None) -> DataFrame:
    """Apply ``step`` ``rounds`` times."""
    out = df
    for i in range(1, rounds + 1):
        out = out.transform(step)
        if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
            out = _cut(out)
    return out


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  again: Callable[[DataFrame], Column], rounds_name: str = "rounds",
                  checkpoint_every: int = 10) -> DataFrame:
    """Per-row do-while loop: apply ``step``, feed back rows for which
    ``again`` holds, emit the others with the number of rounds they ran.

    Every round is one distributed pass over the rows still looping; the loop
    ends when none are left.
    """
    emitted = None
    looping = df.withColumn(rounds_name, F.lit(0).cast("long"))
    i = 0
    while True:
        i += 1
        stepped = step(looping).withColumn(rounds_name, F.col(rounds_name) + 1)
        flag = again(stepped)
        done = stepped.where(~flag)
        emitted = done if emitted is None else emitted.unionByName(done)
        looping = stepped.where(flag)
        if i % checkpoint_every == 0:
            looping = _cut(looping)
            emitted = _cut(emitted)
        if looping.isEmpty():
            return emitted


def countdown(df: DataFrame, value: str, decrement: int = 1, floor: int = 0,
              final_name: str = "final", rounds_name: str = "rounds") -> DataFrame:
    """The do-while loop ``v = v - decrement while v > floor`` in counted form.

    The loop runs ``max(1, ceil((v - floor) / decrement))`` rounds and ends at
    ``v - rounds * decrement``; evaluating that count directly gives the same
    rows as ``iterate_until`` in one pass, however large the values are.
    """
    v = F.col(value).cast("long")
    needed = F.ceil((v - F.lit(floor)) / F.lit(decrement)).cast("long")
    rounds = F.greatest(needed, F.lit(1).cast("long"))
    return df.withColumn(rounds_name, rounds).withColumn(
        final_name, v - F.col(rounds_name) * F.lit(decrement))
