"""Ordered scans within a key that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one
task; a customer holding a third of all rentals would then sit in one task.
``keyed_scan`` computes the same running values with range partitioning:

1. ``repartitionByRange`` on (key, order) splits even a hot key across tasks,
   by sampled boundaries, so each task holds a contiguous run of the order;
   the frame is checkpointed so partition ids stay fixed;
2. a local window per (partition, key) scans each run;
3. a summary per (partition, key) (at most one row per task and key) gives
   each run the totals of the runs before it, which are added back.

The result equals a whole-key window: inclusive running sums, the maximum
over strictly earlier rows, and values of the previous row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.session import checkpoint_dir

PID = "_pid"


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column] | None = None,
    prev_maxes: dict[str, str] | None = None,
    prevs: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running values within each key, in ``order`` (must be a total order).

    sums:       output -> weight column; inclusive running sum of the weight.
    prev_maxes: output -> column; maximum over strictly earlier rows (null on the first).
    prevs:      output -> column; the previous row's value (null on the first).
    Also adds ``_first`` (true on the key's first row). Output keeps all input columns.
    """
    sums = sums or {}
    prev_maxes = prev_maxes or {}
    prevs = prevs or {}
    checkpoint_dir(df.sparkSession)

    weights = {f"_w_{out}": w for out, w in sums.items()}
    staged = df.withColumns(weights) if weights else df
    ranged = (
        staged.repartitionByRange(_partitions(df, num_partitions), *keys, *order)
        .withColumn(PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    local_w = Window.partitionBy(PID, *keys).orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {"_local_n": F.row_number().over(local_w)}
    for out in sums:
        local_cols[f"_ls_{out}"] = F.sum(f"_w_{out}").over(running)
    for out, c in prev_maxes.items():
        local_cols[f"_lm_{out}"] = F.max(c).over(earlier)
    for out, c in prevs.items():
        local_cols[f"_lp_{out}"] = F.lag(c).over(local_w)
    local = ranged.withColumns(local_cols)

    summary_aggs = [F.lit(1).alias("_one")]
    for out in sums:
        summary_aggs.append(F.sum(f"_w_{out}").alias(f"_ts_{out}"))
    for out, c in prev_maxes.items():
        summary_aggs.append(F.max(c).alias(f"_tm_{out}"))
    if prevs:
        last = F.max_by(F.struct(*[F.col(c).alias(out) for out, c in prevs.items()]),
                        F.struct(*[F.col(o) for o in order]))
        summary_aggs.append(last.alias("_tl"))
    summary = ranged.groupBy(PID, *keys).agg(*summary_aggs)

    before = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(PID), *[F.col(k) for k in keys]]
    for out in sums:
        carry_cols.append(F.sum(f"_ts_{out}").over(before).alias(f"_cs_{out}"))
    for out in prev_maxes:
        carry_cols.append(F.max(f"_tm_{out}").over(before).alias(f"_cm_{out}"))
    if prevs:
        carry_cols.append(F.last("_tl").over(before).alias("_cl"))
    carry_cols.append(F.count("_one").over(before).alias("_cn"))
    carry = summary.select(*carry_cols)

    joined = local.join(carry, [PID, *keys], "left")
    first_here = F.col("_local_n") == 1
    final = {"_first": first_here & (F.coalesce(F.col("_cn"), F.lit(0)) == 0)}
    for out in sums:
        final[out] = F.col(f"_ls_{out}") + F.coalesce(F.col(f"_cs_{out}"), F.lit(0))
    for out in prev_maxes:
        final[out] = F.greatest(F.col(f"_lm_{out}"), F.col(f"_cm_{out}"))
    for out in prevs:
        final[out] = F.when(first_here, F.col(f"_cl.{out}")).otherwise(F.col(f"_lp_{out}"))
    result = joined.withColumns(final)
    helper = [c for c in result.columns
              if c.startswith(("_w_", "_ls_", "_lm_", "_lp_", "_cs_", "_cm_")) or c in (PID, "_local_n", "_cl", "_cn")]
    return result.drop(*helper)


def global_row_number(df: DataFrame, order: list[str], out: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` (a total order), without a single-task window."""
    return keyed_scan(df, [], order, sums={out: F.lit(1)}, num_partitions=num_partitions).drop("_first")
