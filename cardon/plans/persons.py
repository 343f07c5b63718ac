"""People as several registers know them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardon.functions.text import clean_text
from cardon.operators.registers import merge_registers

# Which register to believe, the most trusted first: the civil register knows who people are, the offices where they live.
IDENTITY = ("CIVIL", "OFFICE", "HEALTH")
HOUSEHOLD = ("OFFICE", "HEALTH", "CIVIL")
TRUST = {"full_name": IDENTITY, "birth_date": IDENTITY, "sex": IDENTITY, "locality_id": HOUSEHOLD, "household_size": HOUSEHOLD}


def person_records(registers: Mapping[str, DataFrame]) -> DataFrame:
    """One record per person of the registers CIVIL, OFFICE and HEALTH, with the registers that gave the name and the locality."""
    cleaned = {name: rows.withColumn("full_name", clean_text(F.col("full_name"))) for name, rows in registers.items()}
    return merge_registers(cleaned, "beneficiary_id", TRUST, {"full_name": "name_register", "locality_id": "locality_register"})
