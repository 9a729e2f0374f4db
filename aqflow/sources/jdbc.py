"""Copy warehouse tables to and from a relational database through Spark's JDBC source.

Writes append in parallel, one connection per task, in batches; reads split a
numeric column into ranges so each task reads its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 2000, mode: str = "append") -> None:
    """Append ``df`` to ``table`` at ``url`` in batches of ``batch_size`` rows per statement."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read ``table``, split into ``partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions or spark.sparkContext.defaultParallelism, properties=props)
