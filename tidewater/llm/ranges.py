"""Running sums in order, within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def group_key(column: str) -> Column:
    """A text column as a key that is never null, in the same order; null comes first."""
    return F.when(F.col(column).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(column).cast("string")))


def before_each(df: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value`, whole numbers, over the rows before this one in its group.

    The rows are sorted into ranges over (group, *order), so a large group spans many of them. A
    row's sum is that of its own range so far, plus the sums of the group's earlier ranges. `df` is
    read more than once; `group` must not be null.
    """
    ranged = stored(df.repartitionByRange(group, *order).withColumns({"_range": F.spark_partition_id(), "_value": value}), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy(group, "_range").agg(F.sum("_value").alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift")))
    above = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(name, F.coalesce(F.sum("_value").over(above), F.lit(0)))
            .join(shifts, [group, "_range"])
            .withColumn(name, (F.col(name) + F.col("_shift")).cast("long")).drop("_range", "_value", "_shift"))
