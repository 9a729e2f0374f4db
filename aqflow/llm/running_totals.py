"""Global running totals of sorted rows, from totals of the partitions before."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window as W, functions as F

from aqflow.session import shared_dir


def with_running_totals(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``row``, the number of rows before each in the order of ``order``, and ``before``, the sum of their ``size``.

    Sorts by ranges, sums within each partition and adds the totals of the partitions before it;
    no task sees more than its own range.  The sorted rows are checkpointed, so that a lost
    executor cannot change the ranges between the two steps.
    """
    shared_dir(rows.sparkSession)
    names = rows.columns

    def number(batches):
        part, row, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sums = np.cumsum(batch.column(names.index(size)).to_numpy(zero_copy_only=False).astype(np.int64))
            n = batch.num_rows
            before = np.concatenate([[0], sums])[:n] + total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)), pa.array(before)],
                [*names, "part", "row_in_part", "before_in_part"])
            row, total = row + n, total + int(sums[-1]) if n else total

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    numbered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(number, f"{schema}, part int, row_in_part long, before_in_part long").checkpoint())
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    # One row for each partition.
    parts = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("total")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_earlier"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_earlier"))
    return numbered.join(F.broadcast(parts), "part").select(
        *names, (F.col("row_in_part") + F.col("rows_earlier")).alias("row"), (F.col("before_in_part") + F.col("size_earlier")).alias("before"))
