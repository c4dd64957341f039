"""Values that the warehouse types cannot hold are named before they are lost."""

from __future__ import annotations

from pyspark.sql.types import DateType, DecimalType, IntegerType, StructType

from tradeflow.functions.timeparse import parse_rfc3339
from tradeflow.operators.facts import conform_types, unfit_reasons

SCHEMA = StructType().add("price", DecimalType(5, 2)).add("volume", IntegerType()).add("day", DateType())


def test_reasons_name_exactly_the_values_that_become_null(spark):
    rows = spark.createDataFrame([(1.5, 7, "2026-01-05"), (12345.0, 3_000_000_000, "soon"), (None, None, None), (999.99, 1, "2026-02-30")],
                                 "price double, volume long, day string")
    got = conform_types(rows.withColumn("reasons", unfit_reasons(SCHEMA)), SCHEMA).collect()
    assert [tuple(v is None for v in r) for r in got] == [(False,) * 3, (True,) * 3, (True,) * 3, (False, False, True)]
    assert [r[0] for r in rows.select(unfit_reasons(SCHEMA)).collect()] == [
        [], ["price_does_not_fit", "volume_does_not_fit", "day_does_not_fit"], [], ["day_does_not_fit"]]


def test_lower_case_separators_of_event_times_parse(spark):
    times = spark.createDataFrame([("2026-01-05T10:00:00Z",), ("2026-01-05t10:00:00z",), ("2026-01-05t15:30:00+05:30",)], "t string")
    assert times.select(parse_rfc3339("t").alias("t")).distinct().count() == 1
