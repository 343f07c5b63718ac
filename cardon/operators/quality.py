"""Business rules, orphans and contract checks between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.sources.tables import check_schema


def broken_rules(rules: dict[str, Column]) -> Column:
    """Sorted array of the names of rules that are broken (a rule column true means broken)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def grant_rules() -> dict[str, Column]:
    """Named business rules of a current grant with its matched programme.

    A rule whose inputs are NULL, or whose programme did not match, is not
    broken; only the two MISSING rules test for NULL.
    """
    amount, cap = F.col("amount"), F.col("max_amount")
    day = F.to_date("granted_at")
    return {
        "AMOUNT_MISSING": amount.isNull(),
        "AMOUNT_NEGATIVE": amount < 0,
        "AMOUNT_ZERO": amount == 0,
        "OVER_CAP": cap.isNotNull() & (amount > cap),
        "OUTSIDE_PROGRAMME_DATES": (day < F.col("starts_on")) | (F.col("ends_on").isNotNull() & (day > F.col("ends_on"))),
        "UPDATED_BEFORE_GRANTED": F.col("updated_at") < F.col("granted_at"),
        "STATUS_MISSING": F.col("status").isNull(),
    }


def flag_anomalies(grants_with_programme: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """(assistance_id, rules) for grants breaking at least one rule."""
    rules = grant_rules() if rules is None else rules
    return (grants_with_programme.select("assistance_id", broken_rules(rules).alias("rules"))
            .where(F.size("rules") > 0))


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, fk: str, parent_key: str,
                 entity: str, null_reason: str, missing_reason: str) -> DataFrame:
    """(entity, id, ref, reason) for children whose reference is NULL or has no parent.

    Unmatched references come from an anti join against the parent's keys.
    """
    nulls = child.where(F.col(fk).isNull()).select(F.col(child_key).alias("id"), F.col(fk).alias("ref"),
                                                   F.lit(null_reason).alias("reason"))
    keys = parent.select(F.col(parent_key).alias(fk)).distinct()
    missing = (child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
               .select(F.col(child_key).alias("id"), F.col(fk).alias("ref"), F.lit(missing_reason).alias("reason")))
    return (nulls.unionByName(missing)
            .select(F.lit(entity).alias("entity"), F.col("id").cast("long").alias("id"),
                    F.col("ref").cast("long").alias("ref"), "reason"))


STATUS_DOMAIN = ("GRANTED", "PAID", "CANCELLED", "REVERSED")


def extract_row_rules() -> dict[str, Column]:
    """Row rules of the grant extract's contract (true means broken)."""
    return {
        "AMOUNT_REQUIRED": F.col("amount").isNull(),
        "AMOUNT_NEGATIVE": F.col("amount") < 0,
        "BENEFICIARY_REQUIRED": F.col("beneficiary_id").isNull(),
        "PROGRAMME_REQUIRED": F.col("programme_code").isNull(),
        "STATUS_DOMAIN": F.col("status").isNull() | ~F.col("status").isin(*STATUS_DOMAIN),
        "UPDATED_BEFORE_GRANTED": F.col("updated_at") < F.col("granted_at"),
    }


def validate_contract(df: DataFrame, schema: T.StructType, key: str, version: str,
                      row_rules: dict[str, Column] | None = None, name: str = "table"
                      ) -> tuple[DataFrame, DataFrame]:
    """(summary, violations) of ``df`` against its contract.

    A schema that differs from ``schema`` raises before any row is read.
    ``violations`` holds each distinct violating row with its rules and how
    many copies of it exist; ``summary`` has one row per rule (zeros too)
    with n_rows (copies included) and n_keys (distinct keys). Besides the
    row rules, VERSION_CONFLICT marks distinct rows sharing (key, version)
    and REPEATED_ROW rows stored more than once. Rows are first reduced to
    distinct rows with a copy count, so repeats never inflate the windows.
    """
    check_schema(name, df.schema, schema)
    rules = extract_row_rules() if row_rules is None else row_rules
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    per_version = Window.partitionBy(key, version)
    flagged = (distinct.withColumn("_versions", F.count("*").over(per_version))
               .withColumn("rules", broken_rules({**rules,
                                                  "VERSION_CONFLICT": F.col("_versions") > 1,
                                                  "REPEATED_ROW": F.col("_copies") > 1})))
    violations = flagged.where(F.size("rules") > 0).select(*cols, "rules", F.col("_copies").alias("copies"))
    names = sorted([*rules.keys(), "VERSION_CONFLICT", "REPEATED_ROW"])
    exploded = violations.select(key, "copies", F.explode("rules").alias("rule"))
    counts = exploded.groupBy("rule").agg(F.sum("copies").alias("n_rows"), F.countDistinct(key).alias("n_keys"))
    all_rules = df.sparkSession.createDataFrame([(n,) for n in names], "rule string")
    summary = (all_rules.join(F.broadcast(counts), "rule", "left")
               .select("rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                       F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys")))
    return summary, violations
