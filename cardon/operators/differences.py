"""Why totals differ between two versions of a fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAUSES = ["amount_before", "added", "removed", "moved_in", "moved_out", "corrected", "amount_after"]


def explain_totals(before: DataFrame, after: DataFrame, key: str, group: list[str], amount: str = "amount") -> DataFrame:
    """One row per ``group`` with facts in either table: its two totals, and what lies between them.

    ``amount_after = amount_before + added - removed + moved_in - moved_out + corrected``. A fact counts as moved if its group differs,
    and as corrected if it stayed. The tables meet once, by ``key``; each fact adds at most two rows to the totals.
    """
    side = lambda rows, name: rows.select(key, F.struct(*group, F.col(amount).alias("amount")).alias(name))
    old, new = F.col("_old"), F.col("_new")
    stayed = reduce(lambda a, b: a & b, (old[c].eqNullSafe(new[c]) for c in group))

    def entry(where, **values):
        return F.struct(*(where[c].alias(c) for c in group),
                        *(F.coalesce(values.get(c, F.lit(0)), F.lit(0)).cast("decimal(20,4)").alias(c) for c in CAUSES))

    x, y = old["amount"], new["amount"]
    entries = (F.when(old.isNull(), F.array(entry(new, added=y, amount_after=y)))
               .when(new.isNull(), F.array(entry(old, removed=x, amount_before=x)))
               .when(stayed, F.array(entry(old, amount_before=x, amount_after=y, corrected=y - x)))
               .otherwise(F.array(entry(old, amount_before=x, moved_out=x), entry(new, amount_after=y, moved_in=y))))
    return (side(before, "_old").join(side(after, "_new"), key, "full_outer").select(F.explode(entries).alias("_e")).select("_e.*")
            .groupBy(*group).agg(*(F.sum(c).cast("decimal(38,4)").alias(c) for c in CAUSES)))
