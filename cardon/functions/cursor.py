"""Change-cursor predicates over (timestamp, id) pairs, compared lexicographically.

The pair is spelt out with OR and AND so that parquet and JDBC sources receive
the predicate as pushed filters (a row-value comparison is not pushed).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_ID = 2**63 - 1
SMALLEST_ID = -(2**63)


@dataclass(frozen=True)
class Cursor:
    """A position in the change stream: rows up to (ts, id) lexicographically."""

    ts: dt.datetime
    id: int = LARGEST_ID

    def minus(self, look_back: dt.timedelta) -> "Cursor":
        """A lower cursor that re-reads every row changed within ``look_back``."""
        return Cursor(self.ts - look_back, SMALLEST_ID)


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp_ntz literal, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def after(ts: Column, key: Column, cursor: Cursor | None) -> Column:
    """(ts, key) > cursor; always true when there is no cursor."""
    if cursor is None:
        return F.lit(True)
    c_ts = ts_literal(cursor.ts)
    return (ts > c_ts) | ((ts == c_ts) & (key > F.lit(cursor.id)))


def up_to(ts: Column, key: Column, bound: Cursor | None) -> Column:
    """(ts, key) <= bound; always true when there is no bound."""
    if bound is None:
        return F.lit(True)
    b_ts = ts_literal(bound.ts)
    return (ts < b_ts) | ((ts == b_ts) & (key <= F.lit(bound.id)))


def between(ts: Column, key: Column, lower: Cursor | None, upper: Cursor | None) -> Column:
    """lower < (ts, key) <= upper."""
    return after(ts, key, lower) & up_to(ts, key, upper)
