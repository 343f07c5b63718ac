"""Members and attributes of the mart's dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardon.functions.text import clean_document, clean_text
from cardon.operators.keys import assign_keys
from cardon.operators.normalize import RAW_HI, RAW_LO, vulnerability_index
from cardon.operators.routing import SALTA

LOCALITY_ATTRS = ["locality_name", "department", "province"]
BENEFICIARY_ATTRS = ["beneficiary_name", "document_number", "sex", "birth_date", "locality_id",
                     "vulnerability_index"]
PROGRAMME_ATTRS = ["programme_name", "category", "kind"]


def locality_members(localities_homologated: DataFrame, allowed: tuple[int, ...] = (SALTA,)) -> DataFrame:
    """In-scope localities with cleaned names and the canonical province name."""
    return (localities_homologated.where(F.col("province_code").isin(*allowed))
            .select("locality_id",
                    clean_text(F.col("locality_name")).alias("locality_name"),
                    clean_text(F.col("department")).alias("department"),
                    F.col("province_name").alias("province")))


def in_scope_beneficiaries(beneficiaries_latest: DataFrame, localities_homologated: DataFrame,
                           allowed: tuple[int, ...] = (SALTA,)) -> DataFrame:
    """Current beneficiaries whose locality lies in an allowed province.

    Adds the locality's raw name; beneficiaries with a NULL, unknown or
    out-of-scope locality are dropped.
    """
    scope = (localities_homologated.where(F.col("province_code").isin(*allowed))
             .select("locality_id", F.col("locality_name").alias("scope_locality_name")))
    return beneficiaries_latest.join(scope, "locality_id", "inner")


def beneficiary_members(beneficiaries_latest: DataFrame, localities_homologated: DataFrame,
                        allowed: tuple[int, ...] = (SALTA,), lo=RAW_LO, hi=RAW_HI) -> DataFrame:
    """In-scope beneficiaries with cleaned attributes and the normalised index."""
    members = in_scope_beneficiaries(beneficiaries_latest, localities_homologated, allowed)
    return members.select(
        "beneficiary_id",
        clean_text(F.col("full_name")).alias("beneficiary_name"),
        clean_document(F.col("document_number")).alias("document_number"),
        "sex", "birth_date", "locality_id",
        vulnerability_index(F.col("vulnerability_raw"), lo, hi).alias("vulnerability_index"))


def programme_members(programmes: DataFrame) -> DataFrame:
    return programmes.select("programme_code", *PROGRAMME_ATTRS)


def date_members(dates: DataFrame, date_col: str = "grant_date", existing: DataFrame | None = None) -> DataFrame:
    """Every calendar day from the earliest to the latest date, without gaps.

    With ``existing`` the range also covers the dates already in the
    dimension. The range is generated from one row of bounds, so its size is
    the number of days, not of grants.
    """
    span = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    if existing is not None:
        old = existing.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
        span = span.unionByName(old).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")))
    return days.select(
        (F.year("calendar_date") * 10000 + F.month("calendar_date") * 100
         + F.dayofmonth("calendar_date")).cast("int").alias("date_sk"),
        "calendar_date",
        F.year("calendar_date").cast("int").alias("year"),
        F.quarter("calendar_date").cast("int").alias("quarter"),
        F.month("calendar_date").cast("int").alias("month"),
        ((F.dayofweek("calendar_date") + 5) % 7 + 1).cast("int").alias("iso_weekday"))


def date_sk(ts_or_date) -> F.Column:
    """yyyyMMdd of a date or timestamp column as int."""
    d = F.to_date(ts_or_date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def with_surrogate_keys(members: DataFrame, key: str, sk: str, batch_id: str) -> DataFrame:
    """A dimension built from empty: keys 1, 2, ... in ascending natural key."""
    keys = assign_keys(members, None, key, sk).select(key, sk)
    cols = [c for c in members.columns if c != key]
    return (members.join(keys, key, "inner")
            .select(sk, key, *cols, F.lit(batch_id).alias("batch_id")))


def upsert_dimension(target: DataFrame | None, incoming: DataFrame, key: str, sk: str,
                     attrs: list[str], batch_id: str) -> DataFrame:
    """Type 1 merge: attributes from ``incoming`` where the key is there, else from ``target``.

    Existing keys keep their surrogate key; new keys are numbered after the
    largest. ``batch_id`` marks inserted and changed rows; unchanged rows keep
    theirs. The side is chosen by row presence, so a change to NULL is kept.
    Members absent from ``incoming`` stay.
    """
    if target is None:
        return with_surrogate_keys(incoming.select(key, *attrs), key, sk, batch_id)
    keys = assign_keys(incoming, target.select(key, sk), key, sk).select(key, sk)
    t = target.select(key, *[F.col(a).alias(f"_t_{a}") for a in attrs],
                      F.col("batch_id").alias("_t_batch"), F.lit(True).alias("_t_present"))
    i = incoming.select(key, *[F.col(a).alias(f"_i_{a}") for a in attrs], F.lit(True).alias("_i_present"))
    merged = t.join(i, key, "full_outer")
    from_incoming = F.col("_i_present").isNotNull()
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(f"_t_{a}").eqNullSafe(F.col(f"_i_{a}"))
    batch = (F.when(F.col("_t_present").isNull(), F.lit(batch_id))
             .when(from_incoming & changed, F.lit(batch_id))
             .otherwise(F.col("_t_batch")))
    out = merged.select(key, *[F.when(from_incoming, F.col(f"_i_{a}")).otherwise(F.col(f"_t_{a}")).alias(a)
                               for a in attrs], batch.alias("batch_id"))
    return out.join(keys, key, "inner").select(sk, key, *attrs, "batch_id")


def attribute_changes(before: DataFrame, after: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """(key, attribute, old_value, new_value): one row per attribute whose value differs.

    Members present on both sides only; values are compared NULL-safely (a
    change to or from NULL counts) and reported as text. Each member becomes
    at most ``len(attrs)`` rows, so the output is bounded by the dimension.
    """
    b = before.select(key, *[F.col(a).alias(f"_b_{a}") for a in attrs])
    a_ = after.select(key, *[F.col(a).alias(f"_a_{a}") for a in attrs])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"_b_{a}").cast("string").alias("old_value"),
                 F.col(f"_a_{a}").cast("string").alias("new_value"),
                 (~F.col(f"_b_{a}").eqNullSafe(F.col(f"_a_{a}"))).alias("changed"))
        for a in attrs])
    return (b.join(a_, key, "inner")
            .select(key, F.explode(F.filter(pairs, lambda p: p["changed"])).alias("_c"))
            .select(key, "_c.attribute", "_c.old_value", "_c.new_value"))
