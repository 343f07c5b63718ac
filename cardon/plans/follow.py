"""Following the source by its change cursor: batch after batch until no change is left."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import functions as F

from cardon.functions.cursor import SMALLEST_ID, Cursor, after
from cardon.plans.mart import ExtractInput, LoadOptions, Mart, committed_cursor, load_batch
from cardon.sources.tables import Sources

# Changes of grants and people that one batch takes.
CHANGES = 100_000


def next_position(src: Sources, start: Cursor | None, changes: int = CHANGES) -> Cursor | None:
    """The position ``changes`` changes after ``start``, or that of the last change; None if there is none.

    Grants change at (time, id). Changes of people come before those of grants at the same time.
    """
    every = (src.assistance().select(F.col("updated_at").alias("ts"), F.col("assistance_id").alias("id"))
             .unionByName(src.beneficiaries().select(F.col("updated_at").alias("ts"), F.lit(SMALLEST_ID).alias("id"))))
    last = (every.where(after(F.col("ts"), F.col("id"), start)).orderBy("ts", "id").limit(changes)
            .agg(F.max(F.struct("ts", "id")).alias("p")).first()["p"])
    return None if last is None else Cursor(last["ts"], int(last["id"]))


def follow_source(mart: Mart, src: Sources, changes: int = CHANGES, options: LoadOptions | None = None) -> Iterator[Row]:
    """Loads the source's changes in their order from the last committed position on; yields each batch's audit row.

    Every batch sees the people as they were at its end and commits its position with its tables. After a stop the next call
    resumes there, and one without new changes writes nothing. Where a batch ends makes no difference to the mart.
    """
    while (upper := next_position(src, committed_cursor(mart.last_commit()), changes)) is not None:
        people = src.beneficiaries().where(F.col("updated_at") <= F.lit(upper.ts.isoformat(" ")).cast("timestamp_ntz"))
        name = f"changes-{upper.ts:%Y%m%dT%H%M%S%f}-{upper.id}"
        yield load_batch(mart, src.with_table("beneficiaries", people), name, ExtractInput(upper=upper, commit_upper=True), options)
