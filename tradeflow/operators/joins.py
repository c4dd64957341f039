"""Joins of trades to the small warehouse dimensions.

Dimensions are broadcast only after their row count is checked. Beyond the
limit the join falls back to a shuffle in which the trade side is salted, so
one hot symbol is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor. A company version row is about
# 100 bytes, so a broadcast stays near 100 MB at most.
MAX_BROADCAST_ROWS = 1_000_000
# Buckets a hot symbol is spread over when the dimension must be shuffled.
SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads no more than ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def _row_salt(df: DataFrame, buckets: int) -> Column:
    # Deterministic per row content, so a retried task sends every row to the same bucket.
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def attach_version(trades: DataFrame, versions: DataFrame, date_col: str = "trade_date",
                   take: tuple[str, ...] = ("company_sk",), how: str = "left",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Attach columns ``take`` of the version valid on each trade's date (an as-of join).

    A version matches when its symbol equals the trade's as exact text and
    ``start_date <= date < end_date`` (a NULL ``end_date`` is open). Intervals of
    a symbol never overlap, so a left join keeps the trade count.
    """
    v = versions.select(F.col("symbol").alias("_v_symbol"), F.col("start_date").alias("_v_start"),
                        F.col("end_date").alias("_v_end"), *[F.col(c).alias(f"_v_{c}") for c in take])
    d = F.col(date_col)
    valid_on = (F.col("_v_start") <= d) & (F.col("_v_end").isNull() | (d < F.col("_v_end")))
    if fits_broadcast(v, max_broadcast_rows):
        joined = trades.join(F.broadcast(v), (F.col("symbol") == F.col("_v_symbol")) & valid_on, how)
    else:
        salted = trades.withColumn("_salt", _row_salt(trades, salt_buckets))
        spread = v.withColumn("_v_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = ((F.col("symbol") == F.col("_v_symbol")) & (F.col("_salt") == F.col("_v_salt")) & valid_on)
        joined = salted.join(spread, cond, how).drop("_salt", "_v_salt")
    renamed = joined
    for c in take:
        renamed = renamed.withColumnRenamed(f"_v_{c}", c)
    return renamed.drop("_v_symbol", "_v_start", "_v_end")


def attach_by_key(facts: DataFrame, dim: DataFrame, key: str, take: tuple[str, ...],
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join on ``key`` adding ``take`` from a dimension (many-to-one)."""
    d = dim.select(F.col(key).alias("_d_key"), *[F.col(c) for c in take])
    d = maybe_broadcast(d, max_broadcast_rows)
    return facts.join(d, F.col(key) == F.col("_d_key"), "left").drop("_d_key")


def orphan_keys(facts: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Facts whose non-NULL ``key`` matches no row of ``dim`` (a broken foreign key)."""
    keys = dim.select(F.col(dim_key or key).alias("_d_key")).where(F.col("_d_key").isNotNull()).distinct()
    keys = maybe_broadcast(keys, max_broadcast_rows)
    return facts.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_d_key"), "left_anti")
