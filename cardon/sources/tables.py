"""Declared schemas of the source tables and typed readers.

Schemas are never inferred from data: a reader compares the stored schema
with the declared one and fails naming the first column that differs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


ASSISTANCE = _schema(
    ("assistance_id", T.LongType(), False),
    ("beneficiary_id", T.LongType(), True),
    ("programme_code", T.StringType(), True),
    ("amount", MONEY, True),
    ("granted_at", T.TimestampNTZType(), False),
    ("updated_at", T.TimestampNTZType(), False),
    ("status", T.StringType(), True),
    ("payment_channel", T.StringType(), True),
    ("entered_by", T.StringType(), True),
    ("notes", T.StringType(), True),
    ("extracted_at", T.TimestampNTZType(), False),
)

BENEFICIARIES = _schema(
    ("beneficiary_id", T.LongType(), False),
    ("document_number", T.StringType(), True),
    ("full_name", T.StringType(), True),
    ("birth_date", T.DateType(), True),
    ("sex", T.StringType(), True),
    ("locality_id", T.IntegerType(), True),
    ("household_size", T.IntegerType(), True),
    ("vulnerability_raw", T.DecimalType(7, 2), True),
    ("registered_at", T.TimestampNTZType(), False),
    ("updated_at", T.TimestampNTZType(), False),
)

LOCALITIES = _schema(
    ("locality_id", T.IntegerType(), False),
    ("locality_name", T.StringType(), True),
    ("department", T.StringType(), True),
    ("province", T.StringType(), True),
    ("postal_code", T.StringType(), True),
    ("updated_at", T.TimestampNTZType(), False),
)

PROVINCES = _schema(
    ("province_code", T.IntegerType(), False),
    ("province_name", T.StringType(), False),
    ("region", T.StringType(), False),
)

PROVINCE_ALIASES = _schema(
    ("alias", T.StringType(), False),
    ("province_code", T.IntegerType(), False),
)

PROGRAMMES = _schema(
    ("programme_code", T.StringType(), False),
    ("programme_name", T.StringType(), False),
    ("category", T.StringType(), False),
    ("kind", T.StringType(), False),
    ("max_amount", MONEY, True),
    ("active", T.BooleanType(), False),
    ("starts_on", T.DateType(), False),
    ("ends_on", T.DateType(), True),
)

OUTPUT_ENTRY = T.StructType([T.StructField("table", T.StringType()), T.StructField("path", T.StringType())])

RUN_HISTORY = _schema(
    ("batch_id", T.StringType(), False),
    ("attempt", T.IntegerType(), False),
    ("run_seq", T.LongType(), False),
    ("status", T.StringType(), False),
    ("logged_at", T.TimestampType(), False),
    ("cursor_ts", T.TimestampNTZType(), True),
    ("cursor_id", T.LongType(), True),
    ("rows_in", T.LongType(), True),
    ("rows_curated", T.LongType(), True),
    ("error", T.StringType(), True),
    ("outputs", T.ArrayType(OUTPUT_ENTRY), True),
)

ASSISTANCE_FEED = _schema(
    ("file_name", T.StringType(), False),
    ("line_no", T.IntegerType(), False),
    ("landed_at", T.TimestampNTZType(), False),
    ("line", T.StringType(), False),
)

SCHEMAS: dict[str, T.StructType] = {
    "assistance": ASSISTANCE,
    "beneficiaries": BENEFICIARIES,
    "localities": LOCALITIES,
    "provinces": PROVINCES,
    "province_aliases": PROVINCE_ALIASES,
    "programmes": PROGRAMMES,
    "run_history": RUN_HISTORY,
    "assistance_feed": ASSISTANCE_FEED,
}


# Footers read at the same time when a table's files are checked.
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""

    def __init__(self, table: str, column: str, problem: str):
        super().__init__(f"{table}: column '{column}' {problem}")
        self.table = table
        self.column = column


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        return ([f.name for f in stored.fields] == [f.name for f in declared.fields]
                and all(_same_type(a.dataType, b.dataType) for a, b in zip(stored.fields, declared.fields)))
    return stored == declared


def check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch naming the first missing, extra or retyped column."""
    stored_fields = {f.name: f for f in stored.fields}
    declared_names = [f.name for f in declared.fields]
    for f in declared.fields:
        if f.name not in stored_fields:
            raise SchemaMismatch(table, f.name, "is missing")
    for name in stored_fields:
        if name not in declared_names:
            raise SchemaMismatch(table, name, "is not declared")
    for f in declared.fields:
        got = stored_fields[f.name].dataType
        if not _same_type(got, f.dataType):
            raise SchemaMismatch(table, f.name, f"has type {got.simpleString()}, "
                                                f"declared {f.dataType.simpleString()}")


def check_required(table: str, df: DataFrame, declared: T.StructType) -> None:
    """Raise SchemaMismatch if a non-nullable declared column holds a NULL.

    One aggregate pass over the required columns only.
    """
    required = [f.name for f in declared.fields if not f.nullable]
    if not required:
        return
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    for c in required:
        if counts[c]:
            raise SchemaMismatch(table, c, f"is declared NOT NULL and holds {counts[c]} NULL values")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_files(spark: SparkSession, path: str, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch if any file of the table deviates from its declared schema.

    Only footers are read, several files at a time, each by a task of its own.
    """
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for stored in pool.map(lambda f: spark.read.parquet(f).schema, files):
            check_schema(table, stored, declared)


def read_typed(spark: SparkSession, path: str, declared: T.StructType, table: str = "table",
               check_nulls: bool = False) -> DataFrame:
    """Read parquet with its declared schema after checking the stored one.

    The stored schema comes from the footers of all files (no data is read). With
    ``check_nulls`` the non-nullable columns are also verified.
    """
    check_files(spark, path, declared, table)
    df = spark.read.schema(declared).parquet(path)
    if check_nulls:
        check_required(table, df, declared)
    return df


@dataclass
class Sources:
    """The source tables of one mart, read from a folder of parquet tables.

    ``overrides`` replaces a table by a DataFrame (for instance a filtered
    registry), so every job can run on derived inputs.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = read_typed(self.spark, table_path(self.root, name), SCHEMAS[name], name)
        return self._read[name]

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        return Sources(self.spark, self.root, {**self.overrides, name: df})

    def assistance(self) -> DataFrame:
        return self.table("assistance")

    def beneficiaries(self) -> DataFrame:
        return self.table("beneficiaries")

    def localities(self) -> DataFrame:
        return self.table("localities")

    def provinces(self) -> DataFrame:
        return self.table("provinces")

    def province_aliases(self) -> DataFrame:
        return self.table("province_aliases")

    def programmes(self) -> DataFrame:
        return self.table("programmes")

    def run_history(self) -> DataFrame:
        return self.table("run_history")

    def assistance_feed(self) -> DataFrame:
        return self.table("assistance_feed")
