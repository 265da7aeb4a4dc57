"""Order-dependent calculations that scale to skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators range-partition by
key and sort order instead, which splits a hot key into as many slices as it needs. Each slice is
processed independently, then adjusted using one summary row per preceding slice.

Range boundaries are sampled and differ between evaluations, so the slices are checkpointed before
they are reused. Only the first key of a slice can have started in an earlier slice, so the
broadcast summary has at most one row per shuffle partition.

Keys must not be null, and the sort order must be unique within each key.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.operators.tables import new_output_dir


def materialise(rows: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Materialise a DataFrame to storage that survives executor loss.

    Uses a checkpoint unless ``work_dir`` is given. Streaming jobs pass one so that each micro-batch
    overwrites the table ``name`` there instead of accumulating checkpoints.
    """
    if work_dir is None:
        return rows.checkpoint()
    rows.write.mode("overwrite").parquet(f"{work_dir}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work_dir}/{name}")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    work_dir: str | None = None,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, excluding the current row.

    Each keyword names a new column and pairs ``F.sum``, ``F.max`` or ``F.min`` with the value
    to aggregate. The first row of a key has a sum of 0 and a null maximum or minimum.
    """
    combiners = {
        F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        F.max: F.greatest,
        F.min: F.least,
    }
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced_df = (
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                name: fn(value).over(preceding_rows)
                for name, (fn, value) in aggregates.items()
            }
        )
    )
    sliced_df = materialise(sliced_df, work_dir, "-".join(aggregates))

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[fn(value).alias(name) for name, (fn, value) in aggregates.items()])
        .select(
            *keys,
            "_slice",
            F.count("*").over(preceding_slices).alias("_earlier"),
            *[
                fn(name).over(preceding_slices).alias(f"_{name}")
                for name, (fn, _) in aggregates.items()
            ],
        )
        .filter(F.col("_earlier") > 0)
    )
    return sliced_df.join(
        F.broadcast(prefix_aggregates), [*keys, "_slice"], "left"
    ).select(
        *rows.columns,
        *[
            combiners[fn](name, f"_{name}").alias(name)
            for name, (fn, _) in aggregates.items()
        ],
    )


def with_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``run_no``, which starts at 1 for each key and increments whenever ``value`` changes.

    Sampling the range boundaries evaluates ``rows`` an extra time. Pass expensive row-level
    transformations as ``parse``, which runs only once, after repartitioning.
    """
    rows = parse(rows.repartitionByRange(*keys, *order))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    # Wrapping the value in a struct distinguishes a null value from "no previous row".
    is_run_start = ~F.col("_value").eqNullSafe(F.lag("_value").over(slice_window))
    sliced_df = (
        rows.withColumn("_slice", F.spark_partition_id())
        .withColumn("_value", F.struct(value.alias("value")))
        .withColumn("_opens", is_run_start.cast("long"))
        .withColumn(
            "_run",
            F.sum("_opens").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .checkpoint()
    )

    # A slice continues the previous slice's run if it starts with that slice's last value.
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_run = F.col("first").eqNullSafe(F.lag("last").over(key_window))
    offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            F.max("_run").alias("runs"),
            F.min_by("_value", "_run").alias("first"),
            F.max_by("_value", "_run").alias("last"),
        )
        .withColumn("new_runs", F.col("runs") - continues_run.cast("long"))
        .withColumn("_offset", F.sum("new_runs").over(key_window) - F.col("runs"))
        .filter(F.col("_offset") > 0)
        .select(*keys, "_slice", "_offset")
    )
    return sliced_df.join(F.broadcast(offsets), [*keys, "_slice"], "left").select(
        *rows.columns, (F.col("_run") + F.coalesce("_offset", F.lit(0))).alias("run_no")
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    forward: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Left-join each row to the latest version of its key at or before its ``time``.

    With ``forward``, match the earliest version at or after that time. Both sides must have the
    ``key`` and ``time`` columns, and ``versions`` must be unique on them. Unmatched rows are kept.
    The two sides are unioned into one timeline, so no candidate pairs are generated.
    """
    value_cols = [name for name in versions.columns if name not in (key, time)]
    # The hash is only a salt that spreads rows with the same key and timestamp across slices.
    timeline = rows.withColumn("_row", F.xxhash64(*rows.columns)).unionByName(
        versions.filter(F.col(key).isNotNull()).select(
            key, time, F.struct(time, *value_cols).alias("_version")
        ),
        allowMissingColumns=True,
    )
    matched_df = with_running_aggregates(
        timeline,
        [key],
        [F.desc(time) if forward else F.asc(time), F.asc_nulls_first("_row")],
        work_dir,
        match=(F.min if forward else F.max, F.col("_version")),
    )
    return matched_df.filter(F.col("_row").isNotNull()).select(
        *rows.columns, *[F.col("match")[name].alias(name) for name in value_cols]
    )


def lower_median(rows: DataFrame, value: Column, bins: int = 4096) -> int | None:
    """Return the exact lower median of an integer column, or None if it has no values.

    Each pass builds a histogram of at most ``bins`` buckets and narrows the search to the bucket
    containing the median, so the data is never sorted and no task holds more than the histogram.
    """
    values_df = rows.select(value.alias("number"))
    stats = [F.min("number"), F.max("number"), F.count("number")]
    low, high, total = values_df.agg(*stats).first()
    rank = (total - 1) // 2
    while low != high:
        width = F.lit((high - low) // bins + 1)
        in_range_df = values_df.filter(F.col("number").between(low, high))
        histogram = in_range_df.groupBy(
            F.call_function("div", F.col("number") - low, width)
        ).agg(*stats)
        for _, low, high, bucket_size in sorted(histogram.collect()):
            if rank < bucket_size:
                break
            rank -= bucket_size
    return low


def cycle_openers(
    timestamps: DataFrame, cycle_seconds: int, work_dir: str | None = None
) -> DataFrame:
    """Given distinct (``zone_id``, ``at``) rows, return those that start a new cycle in their zone.

    A timestamp starts a cycle only if the previous cycle has ended, so each start depends on all
    earlier ones. To avoid scanning a whole zone in one task, every timestamp is linked to the one
    that would start the next cycle, and the links are traversed by pointer doubling: n consecutive
    cycles take log2(n) iterations of joins.
    """
    duration = timedelta(seconds=cycle_seconds)
    at = F.col("at")

    # Each timestamp appears twice on the timeline: as itself and as the end of the cycle it would
    # start. In descending order, the nearest real timestamp preceding an end is the next start.
    markers = F.array(
        F.struct(at.alias("time"), F.lit(False).alias("is_end")),
        F.struct((at + duration).alias("time"), F.lit(True).alias("is_end")),
    )
    links = with_running_aggregates(
        timestamps.select("zone_id", "at", F.inline(markers)),
        ["zone_id"],
        [F.desc("time"), "is_end"],
        work_dir,
        next_at=(F.min, F.when(~F.col("is_end"), at)),
    ).filter(F.col("next_at").isNotNull())
    # A zone is always idle after a gap of a full cycle. The next timestamp starts a cycle
    # regardless of history, so the chains can be traversed from all such timestamps in parallel.
    gap_links = links.filter(~F.col("is_end") & (F.col("next_at") >= at + duration))
    cycle_starts = (
        timestamps.groupBy("zone_id")
        .agg(F.min("at").alias("at"))
        .unionByName(gap_links.select("zone_id", F.col("next_at").alias("at")))
    )
    cycle_starts = materialise(cycle_starts, work_dir, "openers")
    hops = (
        links.filter(F.col("is_end"))
        .join(
            cycle_starts.withColumnRenamed("at", "next_at"),
            ["zone_id", "next_at"],
            "left_anti",
        )
        .select("zone_id", "at", "next_at")
    )

    # Each iteration doubles both the cycles found per chain and the hop length. Hops are written
    # to a table because a checkpoint would retain a size estimate that squares every iteration.
    # Alternating between two directories keeps the scratch data from growing.
    hops_dir = work_dir or new_output_dir(timestamps.sparkSession, "cycle_openers")
    for iteration in count():
        hops = materialise(hops, hops_dir, f"hops-{iteration % 2}")
        if hops.isEmpty():
            return cycle_starts
        new_starts = hops.join(cycle_starts, ["zone_id", "at"], "left_semi")
        new_starts = new_starts.select("zone_id", F.col("next_at").alias("at"))
        cycle_starts = cycle_starts.unionByName(
            materialise(new_starts, work_dir, f"openers-{iteration}")
        )
        hops = (
            hops.toDF("zone_id", "at", "via")
            .join(hops.toDF("zone_id", "via", "next_at"), ["zone_id", "via"])
            .drop("via")
        )
