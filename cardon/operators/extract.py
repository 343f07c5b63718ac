"""Historical, incremental and paged extraction by change cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor, between, up_to


def extract_historical(df: DataFrame, bound: Cursor, ts: str = "updated_at", key: str = "assistance_id") -> DataFrame:
    """First load: every row with (ts, key) <= bound. The bound is fixed before reading."""
    return df.where(up_to(F.col(ts), F.col(key), bound))


def extract_incremental(df: DataFrame, cursor: Cursor | None, bound: Cursor | None,
                        ts: str = "updated_at", key: str = "assistance_id") -> DataFrame:
    """Rows with cursor < (ts, key) <= bound; the predicate reaches the scan as pushed filters."""
    return df.where(between(F.col(ts), F.col(key), cursor, bound))


def greatest_cursor(df: DataFrame, ts: str = "updated_at", key: str = "assistance_id") -> Cursor | None:
    """The greatest (ts, key) of ``df`` (one aggregate row), None when empty."""
    top = df.agg(F.max(F.struct(F.col(ts).alias("ts"), F.col(key).alias("id"))).alias("m")).first()["m"]
    return None if top is None else Cursor(top["ts"], int(top["id"]))


def next_cursor(batch: DataFrame, previous: Cursor | None, ts: str = "updated_at",
                key: str = "assistance_id") -> Cursor | None:
    """High-water mark after ``batch``: its greatest (ts, key), or ``previous`` when empty."""
    top = greatest_cursor(batch, ts, key)
    if top is None:
        return previous
    if previous is not None and (previous.ts, previous.id) > (top.ts, top.id):
        return previous
    return top


def pages(df: DataFrame, key: str, page_width: int, max_parallel: int) -> DataFrame:
    """Per key-range page: rows, first and last key.

    page = floor(key / page_width) in whole numbers: pages never overlap and cover every row,
    whatever the size or sign of the keys.
    The scan is coalesced to ``max_parallel`` tasks, so at most that many
    readers touch the source at once; each reads its share of pages in turn.
    """
    if page_width <= 0 or max_parallel <= 0:
        raise ValueError("page_width and max_parallel must be positive")
    throttled = df.select(key).coalesce(max_parallel)
    width = F.lit(page_width).cast("long")
    page = F.call_function("div", F.col(key) - F.pmod(F.col(key), width), width)
    return (throttled.groupBy(page.alias("page"))
            .agg(F.count("*").alias("n_rows"), F.min(key).alias("first_id"), F.max(key).alias("last_id")))


def page_borders(df: DataFrame, key: str, n_pages: int, accuracy: int = 100_000) -> list[int]:
    """The last key of every page but the last, so that pages hold about the same number of rows.

    Borders are quantiles of the keys, found in one pass with bounded memory. A key that takes up a whole page or more appears as
    several quantiles; it gets a page of its own.
    """
    shares = [i / n_pages for i in range(1, n_pages)]
    found = df.agg(F.percentile_approx(key, shares, accuracy)).first()[0] or []
    return sorted({*found, *(k - 1 for k in set(found) if found.count(k) > 1)})


def even_pages(df: DataFrame, key: str, amount: str, n_pages: int, max_parallel: int) -> DataFrame:
    """Per page of about equal size: its number from 1, first and last key, rows and exact sum of ``amount``.

    At most ``n_pages`` pages cover every row, and all rows of a key share one. At most ``max_parallel`` readers touch the source at once.
    """
    throttled = df.select(key, amount).coalesce(max_parallel)
    borders = F.array(*map(F.lit, page_borders(throttled, key, n_pages))).cast("array<bigint>")
    # Pages are numbered by the borders below them; equal numbers of borders mean equal pages.
    page = F.size(F.filter(borders, lambda border: border < F.col(key)))
    pages_found = throttled.groupBy(page.alias("_page")).agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count("*").alias("n_rows"),
                                                             F.sum(amount).cast("decimal(38,4)").alias("total_amount"))
    number = F.row_number().over(Window.orderBy("first_id"))  # over the pages, not the rows
    return pages_found.select(number.alias("page"), "first_id", "last_id", "n_rows", "total_amount")


def late_rows(df: DataFrame, ts: str = "updated_at", extracted: str = "extracted_at") -> DataFrame:
    """Rows whose change time was already passed by an earlier extraction.

    watermark(e) = greatest change time among extractions before e. The
    per-extraction maxima have one row per extraction run, so the running
    maximum is a window over a small table, joined back by extraction time.
    """
    per_run = df.groupBy(extracted).agg(F.max(ts).alias("_run_max"))
    earlier = Window.orderBy(extracted).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select(extracted, F.max("_run_max").over(earlier).alias("watermark"))
    rows = df.select("assistance_id", ts, extracted).distinct()
    late = rows.join(marks, extracted).where(F.col(ts) <= F.col("watermark"))
    lag = F.floor(F.timestamp_diff("SECOND", F.col(ts), F.col(extracted)) / F.lit(86400)).cast("int")
    return late.select("assistance_id", ts, extracted, "watermark", lag.alias("lag_days"))

