"""Exact ranks and running totals without a global window.

`Window.orderBy` with no partition key moves every row into one task, and one
with a group's key moves the whole group. These operators keep the result exact
while spreading the work, in the same way for groups of every size:

* `row_numbers` range-partitions on the full sort key (ties on the leading
  column are split by the later columns, so one heavily tied score does not
  land in one task), checkpoints the sorted partitions to the shared folder,
  numbers rows inside each partition, and adds the
  row counts of the earlier partitions. The offsets table has at most one row
  per (partition, group) pair.
* `running_totals` range-partitions the same way, checkpoints, takes running
  sums inside each sorted partition (`mapInPandas`, carrying sums across
  Arrow batches), and adds per-partition offsets from the small table of
  partition sums.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.session import checkpoint

_LOW_BITS = (1 << 33) - 1


def _sorted_ranges(df: DataFrame, keys: list[Column], requested: int | None) -> DataFrame:
    """Checkpointed partitions that follow each other in the order of `keys`.

    Unless a number is requested, adaptive execution joins neighbouring ranges that hold few rows.
    """
    # Range bounds are sampled, so two evaluations could split rows differently;
    # a reliable checkpoint fixes the partitions (and survives lost executors).
    ranges = df.repartitionByRange(requested, *keys) if requested else df.repartitionByRange(*keys)
    return checkpoint(ranges.sortWithinPartitions(*keys))


def row_numbers(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
    checkpointed: bool = False,
) -> DataFrame:
    """Add `rank_col`, 1-based position within each group under a total order.

    `order_cols` must make the order total within a group (end with unique keys),
    so the numbering is deterministic under recomputation. Pass
    `checkpointed=True` when `df` is already a checkpoint, to skip writing it again.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order_cols)
    if not checkpointed:
        df = checkpoint(df)
    ranged = _sorted_ranges(df, keys, num_partitions).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    stats = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = ranged.join(offsets.select("_part", *group_cols, "_offset", "_first"), ["_part", *group_cols])
    return joined.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_pos", "_offset", "_first")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    descending: bool = True,
    prefix: str = "before_",
    num_partitions: int | None = None,
    checkpointed: bool = False,
) -> DataFrame:
    """Add `before_<v>`: the sum of `v` over rows earlier in the order within the group.

    Rows must be unique on (group, order_col). Earlier means a larger `order_col`
    when `descending`, else a smaller one. Pass `checkpointed=True` when `df`
    is already a checkpoint.
    """
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    # The input feeds several branches; writing it once keeps its upstream
    # (scans, joins, aggregation) from running more than once.
    keyed = df.withColumn("_key", key)
    if not checkpointed:
        keyed = checkpoint(keyed)
    keys = [F.col(c).asc() for c in group_cols] + [F.col("_key").asc()]
    parts = _sorted_ranges(keyed, keys, num_partitions).withColumn("_part", F.spark_partition_id())
    within = parts.mapInPandas(
        _exclusive_cumsum(group_cols, value_cols),
        T.StructType(parts.schema.fields + [T.StructField(f"_w_{v}", T.LongType()) for v in value_cols]),
    )
    sums = parts.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(f"_s_{v}") for v in value_cols])
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sums.select(
        "_part", *group_cols,
        *[F.coalesce(F.sum(f"_s_{v}").over(earlier_parts), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    out = within.join(offsets, ["_part", *group_cols])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", (F.col(f"_o_{v}") + F.col(f"_w_{v}")).cast("long"))
    return out.drop("_key", "_part", *[f"_o_{v}" for v in value_cols], *[f"_w_{v}" for v in value_cols])


def _exclusive_cumsum(group_cols: list[str], value_cols: list[str]):
    """Per sorted partition: sum of each value over the earlier rows of the same group."""

    def run(batches):
        carry: dict = {}
        for pdf in batches:
            key = pd.Series(list(pdf[group_cols].itertuples(index=False, name=None)),
                            index=pdf.index, dtype=object)
            out = {}
            for v in value_cols:
                values = pdf[v].fillna(0).astype("int64")
                before = values.groupby(key, sort=False).cumsum() - values
                start = key.map(lambda k, v=v: carry.get((k, v), 0)).astype("int64")
                out[f"_w_{v}"] = (before + start).astype("int64")
                for k, total in values.groupby(key, sort=False).sum().items():
                    carry[(k, v)] = carry.get((k, v), 0) + int(total)
            yield pdf.assign(**out)

    return run
