"""A stored order over all rows of a table, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import new_work_dir
from martflow.sources import tables


def stored_in_order(rows: DataFrame, order: list[str], slot: str = "slot") -> DataFrame:
    """``rows`` written in ascending ``order`` (NULLs first) with a number that ascends with it.

    Rows are dealt to tasks by ranges of ``order`` and sorted there. The upper bits of ``slot``
    (from bit 33 on) are the task, the lower ones count its rows, so there are gaps between tasks.
    Rows are stored before that, as the ranges take a reading of their own. Range limits go through
    the driver, so keep the order columns short.
    """
    rows = tables.replace(rows, new_work_dir(rows.sparkSession, "unordered"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return tables.replace(ranged.withColumn(slot, F.monotonically_increasing_id()),
                          new_work_dir(rows.sparkSession, "in-order"))
