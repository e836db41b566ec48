"""Dense 0..N-1 row numbering in a sort order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. At
scale that task is the whole job, so this operator numbers rows with a
two-level prefix sum instead:

1. Rows are counted per *block*: the leading order columns plus the last one
   divided by ``block_size``. The counts are combined map-side, and a running
   total over the small block table gives each block's first id.
2. Every block is sorted and numbered by itself, which is the only time that
   whole rows move. Its first id is joined on the block, by which the rows
   already lie.

Blocks are keyed by stored columns alone, never by where a row happens to lie,
because both steps must see the same blocks however adaptive execution
partitions them.

The ids depend only on the order columns, never on file splitting or
partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequential_row_id(
    df: DataFrame,
    order_by: list[str],
    id_col: str = "row_id",
    start: int = 0,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add ``id_col``: the row's 0-based position (plus ``start``) in ``order_by`` order.

    ``order_by`` columns sort ascending with NULLs first; the last one must be
    integral (a line number or a scan position). Rows equal in every order
    column take consecutive ids in an unspecified order.
    """
    if not order_by:
        raise ValueError("order_by needs at least one column")
    *leading, last = order_by
    block = F.struct(*leading, F.floor(F.col(last) / block_size).alias("_blk"))
    tagged = df.withColumn("_rid_block", block)

    # First id of every block: a running total over the small block table.
    blocks = tagged.groupBy("_rid_block").agg(F.count(F.lit(1)).alias("_rid_n"))
    running = Window.orderBy("_rid_block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select(
        "_rid_block", (F.sum("_rid_n").over(running) - F.col("_rid_n")).alias("_rid_start"))

    in_block = Window.partitionBy("_rid_block").orderBy(*order_by)
    numbered = tagged.withColumn("_rid_place", F.row_number().over(in_block)).join(blocks, "_rid_block")
    return (numbered
            .withColumn(id_col, (F.lit(start) + F.col("_rid_start") + F.col("_rid_place") - 1).cast("bigint"))
            .drop("_rid_block", "_rid_place", "_rid_start"))
