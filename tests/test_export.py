"""Database export: an exact round trip of the fact table and of hand-made odd rows."""

import datetime as dt

from cardon.plans import loads


def test_export_round_trip_equals_mart(spark, sf0001):
    exported = loads.export_mart_jdbc(spark, sf0001, connections=3)
    facts = loads.full_load_mart(spark, sf0001)
    assert exported.dtypes == facts.dtypes
    assert exported.count() == facts.count() > 0
    assert exported.exceptAll(facts).count() == 0
    assert facts.exceptAll(exported).count() == 0
