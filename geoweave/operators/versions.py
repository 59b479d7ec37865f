"""Keeping one current row per key, and finding repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as a grouped maximum over a struct of the row, ``order`` first, so each task
    pre-aggregates its rows before the shuffle and a key with many versions
    never needs all of them in memory at once. The struct carries each column once;
    name plain columns of ``order`` by text, as an expression travels along beside the row. Grouping treats nulls as equal
    and NaN as equal to NaN. When different rows tie on ``order`` the greatest other columns
    win, so the result does not depend on task order; identical repeats collapse to one row.
    """
    keys = list(keys)
    first = [c if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    others = [c for c in df.columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    named = [c for c in order if isinstance(c, str)] + others
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*first, *others)).alias("__row"))
        .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in named if c not in keys])
        .select(*df.columns)
    )


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of occurrences.

    All columns are the grouping key: nulls equal nulls and NaN equals NaN.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )
