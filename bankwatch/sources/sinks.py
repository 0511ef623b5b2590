"""Writing results to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append ``df`` to an existing table with batched inserts, binding columns by name.

    Spark's JDBC writer names the DataFrame's columns in each INSERT, so the
    table may order its columns differently. Values wider than a column make
    the database reject the batch and the job fail; nothing is truncated.
    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("append")
     .option("batchsize", str(batch_size))
     .option("truncate", "false")
     .jdbc(url=url, table=table, properties=dict(properties or {})))
