"""Exact grouped medians without gathering a group into one task.

``percentile`` and a window sorted per group both hold a whole group in one
task, which breaks down when one key carries a large share of the rows. Here
the median is found by selection instead:

1. count rows per (group, bucket), where a bucket is a fixed-width slice of
   the value range; this is a partially aggregated shuffle;
2. a running count over each group's buckets (few rows per group) locates
   the bucket holding each middle position and the rank inside it;
3. only the rows of those buckets are counted per distinct value, and a
   running count over those values picks the middle values.

Several columns are handled in the same pass, as rows of (column, value).

For an even count the median is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], bucket_width: float = 0.01
) -> DataFrame:
    """One row per group of ``keys``: the exact median of each column's non-null values.

    ``medians`` maps columns to the names of their medians. ``n`` is the number of
    values of the first column.
    """
    group = [*keys, "__name"]
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in medians]))
    rows = df.select(*keys, named.alias("__m")).select(*keys, F.col("__m.name").alias("__name"), F.col("__m.v").alias("__v"))
    rows = rows.where(F.col("__v").isNotNull()).withColumn("__b", F.floor(F.col("__v") / F.lit(bucket_width)))
    per_bucket = rows.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    counted = per_bucket.withColumns(
        {"__hi": F.sum("__c").over(running), "__n": F.sum("__c").over(Window.partitionBy(*group))}
    ).withColumn("__lo", F.col("__hi") - F.col("__c"))
    # The 1-based middle positions (equal for an odd count) that fall into the bucket.
    middle = F.array_distinct(F.array(F.floor((F.col("__n") + 1) / 2), F.ceil((F.col("__n") + 1) / 2)))
    inside = F.filter(middle, lambda p: (p > F.col("__lo")) & (p <= F.col("__hi")))
    wanted = counted.withColumn("__pos", inside).where(F.size("__pos") > 0).select(*group, "__b", "__lo", "__n", "__pos")
    values = (
        rows.join(wanted, [*group, "__b"])
        .groupBy(*group, "__b", "__lo", "__n", "__pos", "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    in_bucket = Window.partitionBy(*group, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    upto = values.withColumn("__hi", F.col("__lo") + F.sum("__c").over(in_bucket))
    picked = upto.where(F.exists("__pos", lambda p: (p > F.col("__hi") - F.col("__c")) & (p <= F.col("__hi"))))

    def of(column, aggregate, value):
        return aggregate(F.when(F.col("__name") == column, F.col(value)))

    return picked.groupBy(*keys).agg(
        *[((of(c, F.min, "__v") + of(c, F.max, "__v")) / 2).alias(out) for c, out in medians.items()],
        of(next(iter(medians)), F.max, "__n").alias("n"),
    )
