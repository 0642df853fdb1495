"""Device log analysis: three parsing dialects and counts by time, level, tag and process.

Lines are rows of a ``value`` column (``spark.read.text`` or a table). All
parsing is native regular-expression work on the JVM, so it stays inside
whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_or_zero
from tessera.operators.core import top_k, value_shares

# Strict threadtime layout: MM-DD HH:MM:SS.mmm PID TID LEVEL TAG: (levels I, W, D, E, V only).
STRICT_PATTERN = r"^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):"
# Tolerant time shapes, tried left to right at each position.
STAMP_PATTERN = r"(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})|(\d{2}-\d{2} \d{2}:\d{2})|(\d{2}:\d{2}:\d{2})"
# Tolerant level: a one-letter word or a bracketed level word, any case.
LEVEL_PATTERN = r"(?iU)\b([EWIDV])\b|\[(ERROR|WARN|WARNING|INFO|DEBUG|VERBOSE)\]"
HOUR_MINUTE_PATTERN = r"(\d{2}):\d{2}"
# Positional dialect: levels accepted in token 4.
POSITIONAL_LEVELS = ["D", "E", "F", "I", "V", "W"]
# Long names of the strict levels.
LEVEL_NAMES = {"I": "INFO", "D": "DEBUG", "W": "WARNING", "E": "ERROR", "V": "VERBOSE"}


def _strip(col: F.Column) -> F.Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """Anchored threadtime parse; lines that do not match are dropped."""
    v = F.col(value)

    def g(i: int) -> F.Column:
        return F.regexp_extract(v, STRICT_PATTERN, i)

    return lines.where(v.rlike(STRICT_PATTERN)).select(
        *[c for c in lines.columns if c != value],
        g(1).alias("date"), g(3).alias("hour"), g(2).alias("minute"), g(5).alias("pid"), g(6).alias("tid"),
        g(7).alias("level"), _strip(g(8)).alias("tag"),
    )


def parse_tolerant(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep every line: first time shape found, level letter or word, hour and minute buckets."""
    v = F.col(value)
    stamp = F.nullif(F.regexp_extract(v, STAMP_PATTERN, 0), F.lit(""))
    letter = F.nullif(F.regexp_extract(v, LEVEL_PATTERN, 1), F.lit(""))
    word = F.nullif(F.regexp_extract(v, LEVEL_PATTERN, 2), F.lit(""))
    level = F.coalesce(F.upper(F.coalesce(letter, word)), F.lit("UNKNOWN"))
    hm = F.nullif(F.regexp_extract(stamp, HOUR_MINUTE_PATTERN, 0), F.lit(""))
    hh = F.nullif(F.regexp_extract(stamp, HOUR_MINUTE_PATTERN, 1), F.lit(""))
    return lines.select(
        *[c for c in lines.columns if c != value],
        stamp.alias("stamp"), level.alias("level"),
        F.coalesce(F.concat(hh, F.lit(":00")), F.lit("UNKNOWN")).alias("hour_bucket"),
        F.coalesce(hm, F.lit("UNKNOWN")).alias("minute_bucket"),
    )


def parse_positional(lines: DataFrame, year: int = 2023, value: str = "value") -> DataFrame:
    """Split on single spaces; month-day and hour:minute with a supplied year, and token 4 as level.

    The month-day and hour:minute tokens must look like ``M-D`` and ``H:M``
    with one or two digits each and valid ranges; the date itself must exist
    in ``year``. Time and level fail independently.
    """
    tokens = F.split(F.col(value), " ", -1)
    t0 = F.get(tokens, 0)
    t1 = F.get(tokens, 1)
    hm = F.regexp_extract(t1, r"^(.*):[^:]*$", 1)
    hm = F.when(t1.contains(":"), hm).otherwise(t1)
    md_ok = t0.rlike(r"^(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9])$")
    hm_ok = hm.rlike(r"^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9])$")
    day = F.try_to_date(F.concat(F.lit(f"{year:04d}-"), t0), "yyyy-M-d")
    hh = F.lpad(F.regexp_extract(hm, r"^([0-9]+):", 1), 2, "0")
    mm = F.lpad(F.regexp_extract(hm, r":([0-9]+)$", 1), 2, "0")
    minute_ts = F.when(t1.isNotNull() & md_ok & hm_ok & day.isNotNull(),
                       F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mm))
    level = F.get(tokens, 4)
    return lines.select(
        *[c for c in lines.columns if c != value],
        minute_ts.alias("minute_ts"),
        F.when(level.isin(POSITIONAL_LEVELS), level).alias("level"),
    )


def counts_by(parsed: DataFrame, keys: list[str], name: str = "lines") -> DataFrame:
    return parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def level_distribution(parsed: DataFrame) -> DataFrame:
    """Count, long name and percentage of each level."""
    names = F.create_map(*[x for kv in LEVEL_NAMES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    shares = value_shares(parsed, "level", "lines", "pct")
    return shares.select("level", F.coalesce(F.try_element_at(names, F.col("level")), F.col("level")).alias("level_name"),
                         "lines", "pct")


def overview(parsed: DataFrame) -> DataFrame:
    """Parsed lines, distinct minutes, pids and tags, and lines per active minute."""
    base = parsed.agg(
        F.count(F.lit(1)).alias("parsed_lines"),
        F.count_distinct("minute").alias("distinct_minutes"),
        F.count_distinct("pid").alias("distinct_pids"),
        F.count_distinct("tag").alias("distinct_tags"),
    )
    return base.withColumn("lines_per_minute", ratio_or_zero(F.col("parsed_lines"), F.col("distinct_minutes")))


def bucket_counts(parsed: DataFrame, reports: dict[str, str]) -> DataFrame:
    """Line counts per value of several columns in one pass; ``reports`` maps a report's name to its column."""
    keys = F.array(*[F.struct(F.lit(name).alias("report"), F.col(col).alias("key")) for name, col in reports.items()])
    return parsed.select(F.explode(keys).alias("k")).groupBy(
        F.col("k.report").alias("report"), F.col("k.key").alias("key")).agg(F.count(F.lit(1)).alias("count"))


def rate_stats(tolerant: DataFrame) -> DataFrame:
    """Mean, max and min lines per minute bucket and per hour bucket (UNKNOWN included)."""
    counts = bucket_counts(tolerant, {"minute": "minute_bucket", "hour": "hour_bucket"})

    def stats(grain: str) -> F.Column:
        n = F.when(F.col("report") == grain, F.col("count"))
        return F.struct(F.lit(grain).alias("grain"), F.count(n).alias("buckets"), F.avg(n).alias("mean_count"),
                        F.max(n).alias("max_count"), F.min(n).alias("min_count"))

    return counts.agg(F.array(stats("minute"), stats("hour")).alias("grains")).select(F.inline("grains"))


def report_counts(tolerant: DataFrame) -> DataFrame:
    """Line counts per level, hour bucket and minute bucket as (report, key, count) rows."""
    return bucket_counts(tolerant, {"level": "level", "hour": "hour_bucket", "minute": "minute_bucket"})


def top_keys(parsed: DataFrame, key: str, k: int) -> DataFrame:
    per = counts_by(parsed, [key])
    return top_k(per, [F.col("lines").desc(), F.col(key).asc()], k)


def message_patterns(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strictly parsed lines per tag and message, where messages that differ only in their numbers are one pattern."""
    message = F.regexp_replace(F.regexp_replace(F.col(value), STRICT_PATTERN, ""), "[0-9]+", "#")
    named = parse_strict(lines.withColumn("pattern", F.regexp_replace(message, r"^[ \t-\r]+|[ \t-\r]+\z", "")), value)
    return named.groupBy("tag", "pattern").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "E").alias("errors"),
        F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line"))
