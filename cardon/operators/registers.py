"""One record per key from several registers, each attribute from the most trusted register that has it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardon.functions.text import collapse_space


def merge_registers(registers: Mapping[str, DataFrame], key: str, trust: Mapping[str, Sequence[str]],
                    tell: Mapping[str, str] | None = None) -> DataFrame:
    """One row per ``key`` found in any register, with every attribute of ``trust``.

    ``trust`` lists for each attribute the registers to take it from, the most trusted first; NULL and blank texts never count as a
    value. ``tell`` names a column for some attributes that says which register gave the value. Of several values in one register
    the smallest is taken, so the order of registers and rows doesn't matter. All attributes come from one grouping, which
    merges rows in each task before they are shuffled.
    """
    unknown = {name for order in trust.values() for name in order} - set(registers)
    if unknown:
        raise ValueError(f"no such register: {', '.join(sorted(unknown))}")

    def value(rows: DataFrame, attribute: str) -> Column:
        column = F.col(attribute)
        return F.when(collapse_space(column) != "", column) if isinstance(rows.schema[attribute].dataType, StringType) else column

    def candidate(rows: DataFrame, name: str, attribute: str) -> Column | None:
        if attribute not in rows.columns or name not in trust[attribute]:
            return None
        given = value(rows, attribute)
        return F.when(given.isNotNull(), F.struct(F.lit(trust[attribute].index(name)).alias("place"), given.alias("value"),
                                                  F.lit(name).alias("register"))).alias(attribute)

    parts = [rows.select(key, *(c for a in trust if (c := candidate(rows, name, a)) is not None)) for name, rows in sorted(registers.items())]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    best = every.groupBy(key).agg(*(F.min(a).alias(a) for a in trust))
    return best.select(key, *(F.col(a)["value"].alias(a) for a in trust),
                       *(F.col(a)["register"].alias(column) for a, column in (tell or {}).items()))
