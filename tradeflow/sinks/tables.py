"""Database tables over JDBC.

A JDBC append commits partition by partition, so a failed load can leave part
of its rows behind; the replace loaders in ``plans.staging`` avoid that by
writing Parquet partitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                num_partitions: int | None = None) -> None:
    """Append ``df`` to a database table, creating it when absent. A rerun duplicates the rows.

    ``num_partitions`` bounds the number of concurrent connections.
    """
    writer = df.write
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode="append", properties=properties or {})
