"""Generic table operators shared by every workload.

All of them are plain DataFrame compositions: Catalyst plans the partial and
final aggregation, the top-k (``TakeOrderedAndProject``) and the joins. Where a
scalar computed over the whole table is needed (a total, a global maximum), it
is a one-row aggregate joined back with a broadcast: its size is one row, so
the broadcast is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_scalar(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (bounded broadcast)."""
    return df.crossJoin(F.broadcast(scalar_row))


def value_shares(df: DataFrame, col: str, count_name: str = "count", pct_name: str = "pct") -> DataFrame:
    """Count per value of ``col`` and its percentage of all counted rows."""
    grouped = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = grouped.agg(F.sum(count_name).alias("_total"))
    return (
        with_scalar(grouped, total)
        .withColumn(pct_name, F.col(count_name) * F.lit(100.0) / F.col("_total"))
        .drop("_total")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``order`` must end with a unique key so ties are settled. Spark plans the
    sort plus limit as a per-partition top-k merged on one task, so only
    ``k`` rows per partition ever move.
    """
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(k)
    ranked = limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *[c for c in df.columns])


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, in one pass.

    Returns rows ``(column, statistic, value)``; values are doubles.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    pairs = []
    for c in cols:
        for stat in ("count", "mean", "stddev", "min", "max"):
            pairs.append(F.struct(F.lit(c).alias("column"), F.lit(stat).alias("statistic"),
                                  F.col(f"{c}__{stat}").alias("value")))
    return wide.select(F.explode(F.array(*pairs)).alias("s")).select("s.*")


def numeric_stats(df: DataFrame, col: str) -> DataFrame:
    """count, min, max, sum, mean and population stddev of one column."""
    x = F.col(col)
    return df.agg(
        F.count(x).alias("count"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.sum(x).alias("sum"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stddev"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, one pass, one row per column in table order."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
             for i, c in enumerate(df.columns)]
    return wide.select(F.explode(F.array(*pairs)).alias("s")).select("s.*")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def dedup_rows(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[ColumnLike] | None = None) -> DataFrame:
    """Whole-row dedup, or one row per key: the first under ``order``.

    The per-key survivor is chosen with ``min_by`` over a struct, a plain
    aggregate with partial merging, so a hot key never gathers its rows.
    """
    if not keys:
        return df.distinct()
    if not order:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[_col(o) for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def bucketize(col: Column, edges: Sequence[float], labels: Sequence[str], closed: str = "right_open") -> Column:
    """Labelled bands from ascending edges: ``len(labels) == len(edges) + 1``.

    ``right_open`` gives ``x < edge`` bands; ``right_closed`` gives ``x <= edge``.
    NULL input stays NULL.
    """
    assert len(labels) == len(edges) + 1
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge) if closed == "right_open" else col <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "_rank",
                partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Exact 1-based rank of every row under ``order`` without a one-task window.

    Rows are range-partitioned on the sort key, sorted inside each partition
    and written once with their partition and position; a row's rank is its
    position plus the number of rows in all earlier partitions. Counts and rows
    come from that one copy, because a second range shuffle may sample other
    bounds. The table of offsets has one row per partition, which bounds its
    broadcast. ``order`` must end with a unique key. With ``total_name`` the row
    count of the whole table is attached too.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = materialize(
        ranged.sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)),
        "ranked-rows",
    )
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_all", F.sum("_n").over(everything)).select("_pid", "_off", "_all")
    ranked = placed.join(F.broadcast(offsets), "_pid").withColumn(rank_name, F.col("_off") + F.col("_pos") + F.lit(1))
    if total_name:
        ranked = ranked.withColumn(total_name, F.col("_all"))
    return ranked.drop("_pid", "_pos", "_off", "_all")


def ntile_column(rank: Column, n: Column, tiles: int) -> Column:
    """``ntile(tiles)`` of a 1-based rank among ``n`` rows.

    With q = n div tiles and r = n mod tiles, the first r tiles hold q + 1
    rows and the others q, filled in rank order.
    """
    q = F.floor(n / F.lit(tiles))
    r = n - q * F.lit(tiles)
    big = q + F.lit(1)
    cut = r * big
    first = F.floor((rank - F.lit(1)) / big) + F.lit(1)
    later = r + F.floor((rank - cut - F.lit(1)) / F.when(q > 0, q).otherwise(F.lit(1))) + F.lit(1)
    return F.when(rank <= cut, first).otherwise(later).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], tiles: int, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Exact ``ntile`` over the whole table, computed with :func:`global_rank`."""
    ranked = global_rank(df, order, "_rank", partitions, total_name="_total")
    return ranked.withColumn(out, ntile_column(F.col("_rank"), F.col("_total"), tiles)).drop("_rank", "_total")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage of a result that several later passes read, so they do
    not each recompute it, and survives the loss of the executors that built it.
    """
    from tessera.session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max], last bin closed; empty bins included.

    Also returns the overall mean and exact median in every row. The bin table
    has ``bins`` rows and the range row is a one-row aggregate, both bounded.
    """
    x = F.col(col).cast("double")
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    stats = values.agg(
        F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"),
        F.avg("_x").alias("mean_value"), F.median("_x").alias("median_value"),
    ).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
        "mean_value", "median_value",
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    counted = (
        with_scalar(values, stats)
        .withColumn("bin", F.least(F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        with_scalar(all_bins, stats)
        .join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean_value", "median_value",
        )
    )


def group_medians(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Exact median of ``col`` in every group; the mean of the two middle values for an even number.

    Values are ranked over the whole table, ordered by group and value, so a large group spreads over many tasks.
    The median is read at the middle ranks of its group. NULL values do not count.
    """
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_value"),
                                                     F.monotonically_increasing_id().alias("_row"))
    ranked = global_rank(values, [*[F.asc_nulls_first(c) for c in by], F.col("_value"), F.col("_row")])
    sizes = ranked.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = F.col("_rank") - F.col("_first")
    middle = place.between(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))
    return ranked.join(sizes, same).where(middle).groupBy(*by).agg(F.avg("_value").alias("median"))


def histogram_by(df: DataFrame, by: Sequence[str], col: str, bins: int) -> DataFrame:
    """Equal-width bins over each group's own range, empty ones included, with the group's exact median.

    Columns: ``by``, bin (from 1), bin_low, bin_high, count, median. The last bin is closed. A group with one
    distinct value gets a range of one around it.
    """
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).select(*by, x.alias("_x"))
    ranges = values.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    half = F.when(F.col("_lo") == F.col("_hi"), 0.5).otherwise(0.0)
    ranges = ranges.select(*[F.col(c).alias(f"_{c}") for c in by], (F.col("_lo") - half).alias("_lo"), (F.col("_hi") + half).alias("_hi"))
    medians = group_medians(df, by, col).select(*[F.col(c).alias(f"_m_{c}") for c in by], "median")

    def matches(prefix: str, other: str) -> F.Column:
        result = F.lit(True)
        for c in by:
            result = result & F.col(f"{prefix}{c}").eqNullSafe(F.col(f"{other}{c}"))
        return result

    width = F.col("_hi") - F.col("_lo")
    # Multiplied first, so that a whole number on an edge falls into the upper bin.
    at = F.least(F.floor((F.col("_x") - F.col("_lo")) * bins / width) + 1, F.lit(bins)).cast("int")
    counted = values.join(ranges, matches("", "_")).groupBy(*by, at.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = ranges.join(medians, matches("_", "_m_")).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counted, matches("_", "") & (F.col("bin") == F.col("_bin")), "left").select(
        *[F.col(f"_{c}").alias(c) for c in by], "bin", (F.col("_lo") + (F.col("bin") - 1) * width / bins).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * width / bins).alias("bin_high"), F.coalesce("_n", F.lit(0)).cast("long").alias("count"),
        "median")


def zero_filled_pivot(df: DataFrame, rows: str, cols: str, values: Sequence, names: Sequence[str] | None = None) -> DataFrame:
    """Count matrix ``rows x cols`` with one column per listed value, 0 when empty."""
    pivoted = df.groupBy(rows).pivot(cols, list(values)).count()
    names = list(names) if names else [str(v) for v in values]
    out = pivoted.select(rows, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(n)
                                 for v, n in zip(values, names)])
    return out


def project(df: DataFrame, renames: dict[str, str] | None = None, casts: dict[str, str] | None = None,
            keep: Sequence[str] | None = None) -> DataFrame:
    """Select, rename and cast in one projection; casts that fail give NULL instead of an error."""
    renames = renames or {}
    casts = casts or {}
    names = list(keep) if keep else df.columns
    cols = []
    for c in names:
        out = renames.get(c, c)
        expr = F.col(f"`{c}`")
        if out in casts:
            expr = expr.try_cast(casts[out])
        cols.append(expr.alias(out))
    return df.select(*cols)


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order and types: missing ones as NULL, extras dropped, casts that fail as NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def sample_rows(df: DataFrame, fraction: float, keys: Sequence[str], seed: int = 42, cap: int | None = None) -> DataFrame:
    """Repeatable Bernoulli sample: a row is kept when a seeded hash of its keys falls under ``fraction``.

    The same rows come back whatever the partitioning. ``cap`` keeps the kept
    rows with the smallest hashes. Hashes are uniform, so a first cut at a
    threshold a few times ``cap / rows`` leaves only a few times ``cap`` rows;
    when a count confirms at least ``cap`` of them pass, the top-k runs on
    those alone (the same rows, since every row under the cut has a smaller
    hash than every row above it), instead of merging ``cap`` rows from every
    partition in one task.
    """
    u = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1 << 40)).cast("double") / float(1 << 40)
    hashed = df.withColumn("_u", u)
    kept = hashed.where(F.col("_u") < fraction)
    if cap is None:
        return kept.drop("_u")
    rows = df.count()
    cut = min(fraction, (4.0 * cap + 64.0) / max(rows, 1))
    narrowed = hashed.where(F.col("_u") < cut)
    source = narrowed if cut < fraction and narrowed.count() >= cap else kept
    return source.orderBy("_u", *keys).limit(cap).drop("_u")


def label_timeseries(df: DataFrame, ts: str, label: str, labels: Sequence[str], every: str = "1 hour") -> DataFrame:
    """Rows per tumbling window and label, one zero-filled column per listed label."""
    counts = df.groupBy(F.window(ts, every).start.alias("window_start")).pivot(label, list(labels)).count()
    return counts.select("window_start", *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(str(v))
                                           for v in labels])
