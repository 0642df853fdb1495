"""Device log jobs over the ``log_lines`` table (``line_id, value``).

``*_SQL`` constants restate the reports in DuckDB SQL over a view ``log_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs as L
from tessera.session import scratch_path
from tessera.sources.files import write_text_counts
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_lines")


def parse_logs_strict(spark, base):
    return L.parse_strict(_lines(spark, base))


def parse_logs_tolerant(spark, base):
    return L.parse_tolerant(_lines(spark, base))


def parse_logs_positional(spark, base, year: int = 2023):
    return L.parse_positional(_lines(spark, base), year)


def log_counts_export(spark, base, out: str | None = None):
    """Whole log job: tolerant parse, then ``key: count`` files per level, hour and minute.

    The three reports come from one aggregate over the parsed lines, which is
    persisted to the shared folder so the files and the returned rows agree.
    """
    out = out or scratch_path(spark, "log-counts")
    counts = L.report_counts(L.parse_tolerant(_lines(spark, base)))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    for report in ("level", "hour", "minute"):
        write_text_counts(stored.where(F.col("report") == report), f"{out}/count_by_{report}")
    return stored


def log_counts_by_minute(spark, base):
    return L.counts_by(L.parse_strict(_lines(spark, base)), ["minute"])


def log_counts_by_hour(spark, base):
    return L.counts_by(L.parse_strict(_lines(spark, base)), ["hour"])


def log_counts_by_calendar_minute(spark, base, year: int = 2023):
    parsed = L.parse_positional(_lines(spark, base), year).where(F.col("minute_ts").isNotNull())
    return L.counts_by(parsed, ["minute_ts"])


def log_level_distribution(spark, base):
    return L.level_distribution(L.parse_strict(_lines(spark, base)))


def log_counts_by_minute_level(spark, base):
    return L.counts_by(L.parse_strict(_lines(spark, base)), ["minute", "level"])


def log_overview(spark, base):
    return L.overview(L.parse_strict(_lines(spark, base)))


def log_rate_stats(spark, base):
    return L.rate_stats(L.parse_tolerant(_lines(spark, base)))


def top_log_tags(spark, base):
    return L.top_keys(L.parse_strict(_lines(spark, base)), "tag", 10)


def top_log_pids(spark, base):
    return L.top_keys(L.parse_strict(_lines(spark, base)), "pid", 10)


def busiest_log_minutes(spark, base):
    return L.top_keys(L.parse_strict(_lines(spark, base)), "minute", 50)


# ---------------------------------------------------------------- DuckDB SQL

STRICT_CTE = r"""
strict AS (
  SELECT line_id,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 1) AS date,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 3) AS hour,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 2) AS minute,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 5) AS pid,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 6) AS tid,
    regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 7) AS level,
    regexp_replace(regexp_extract(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):', 8),
                   '^\s+|\s+$', '', 'g') AS tag
  FROM log_lines
  WHERE regexp_matches(value, '^(\d{2}-\d{2})\s+((\d{2}):\d{2}):(\d{2}\.\d{3})\s+(\d+)\s+(\d+)\s+([IWDEV])\s+([^:]+):')
)"""

PARSE_LOGS_STRICT_SQL = f"WITH {STRICT_CTE} SELECT * FROM strict"

TOLERANT_CTE = r"""
t0 AS (
  SELECT line_id,
    nullif(regexp_extract(value, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})|(\d{2}-\d{2} \d{2}:\d{2})|(\d{2}:\d{2}:\d{2})', 0), '') AS stamp,
    nullif(regexp_extract(value, '(?i)\b([EWIDV])\b|\[(ERROR|WARN|WARNING|INFO|DEBUG|VERBOSE)\]', 1), '') AS l1,
    nullif(regexp_extract(value, '(?i)\b([EWIDV])\b|\[(ERROR|WARN|WARNING|INFO|DEBUG|VERBOSE)\]', 2), '') AS l2
  FROM log_lines
), tolerant AS (
  SELECT line_id, stamp, coalesce(upper(coalesce(l1, l2)), 'UNKNOWN') AS level,
    coalesce(nullif(regexp_extract(stamp, '(\d{2}):\d{2}', 1), '') || ':00', 'UNKNOWN') AS hour_bucket,
    coalesce(nullif(regexp_extract(stamp, '(\d{2}):\d{2}', 0), ''), 'UNKNOWN') AS minute_bucket
  FROM t0
)"""

PARSE_LOGS_TOLERANT_SQL = f"WITH {TOLERANT_CTE} SELECT * FROM tolerant"

POSITIONAL_CTE = r"""
p0 AS (
  SELECT line_id, string_split(value, ' ') AS tok FROM log_lines
), p1 AS (
  SELECT line_id, tok[1] AS t0, tok[2] AS t1, tok[5] AS t4,
    CASE WHEN contains(tok[2], ':') THEN regexp_extract(tok[2], '^(.*):[^:]*$', 1) ELSE tok[2] END AS hm
  FROM p0
), pos AS (
  SELECT line_id,
    CASE WHEN t1 IS NOT NULL
          AND regexp_matches(t0, '^(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9])$')
          AND regexp_matches(hm, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9])$')
          AND try_strptime('2023-' || t0, '%Y-%m-%d') IS NOT NULL
      THEN strftime(try_strptime('2023-' || t0, '%Y-%m-%d'), '%Y-%m-%d') || ' ' ||
           lpad(regexp_extract(hm, '^([0-9]+):', 1), 2, '0') || ':' || lpad(regexp_extract(hm, ':([0-9]+)$', 1), 2, '0')
    END AS minute_ts,
    CASE WHEN t4 IN ('D', 'E', 'F', 'I', 'V', 'W') THEN t4 END AS level
  FROM p1
)"""

PARSE_LOGS_POSITIONAL_SQL = f"WITH {POSITIONAL_CTE} SELECT * FROM pos"

LOG_COUNTS_EXPORT_SQL = f"""WITH {TOLERANT_CTE}
SELECT 'level' AS report, level AS key, count(*) AS count FROM tolerant GROUP BY level
UNION ALL SELECT 'hour', hour_bucket, count(*) FROM tolerant GROUP BY hour_bucket
UNION ALL SELECT 'minute', minute_bucket, count(*) FROM tolerant GROUP BY minute_bucket"""

LOG_COUNTS_BY_MINUTE_SQL = f"WITH {STRICT_CTE} SELECT minute, count(*) AS lines FROM strict GROUP BY minute"
LOG_COUNTS_BY_HOUR_SQL = f"WITH {STRICT_CTE} SELECT hour, count(*) AS lines FROM strict GROUP BY hour"
LOG_COUNTS_BY_CALENDAR_MINUTE_SQL = f"""WITH {POSITIONAL_CTE}
SELECT minute_ts, count(*) AS lines FROM pos WHERE minute_ts IS NOT NULL GROUP BY minute_ts"""

LOG_LEVEL_DISTRIBUTION_SQL = f"""WITH {STRICT_CTE}
SELECT level, CASE level WHEN 'I' THEN 'INFO' WHEN 'D' THEN 'DEBUG' WHEN 'W' THEN 'WARNING' WHEN 'E' THEN 'ERROR'
                         WHEN 'V' THEN 'VERBOSE' ELSE level END AS level_name,
       count(*) AS lines, 100.0 * count(*) / (SELECT count(*) FROM strict) AS pct
FROM strict GROUP BY level"""

LOG_COUNTS_BY_MINUTE_LEVEL_SQL = f"""WITH {STRICT_CTE}
SELECT minute, level, count(*) AS lines FROM strict GROUP BY minute, level"""

LOG_OVERVIEW_SQL = f"""WITH {STRICT_CTE}
SELECT count(*) AS parsed_lines, count(DISTINCT minute) AS distinct_minutes, count(DISTINCT pid) AS distinct_pids,
       count(DISTINCT tag) AS distinct_tags,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) / count(DISTINCT minute) END AS lines_per_minute
FROM strict"""

LOG_RATE_STATS_SQL = f"""WITH {TOLERANT_CTE},
m AS (SELECT minute_bucket, count(*) AS n FROM tolerant GROUP BY 1),
h AS (SELECT hour_bucket, count(*) AS n FROM tolerant GROUP BY 1)
SELECT 'minute' AS grain, count(*) AS buckets, avg(n) AS mean_count, max(n) AS max_count, min(n) AS min_count FROM m
UNION ALL SELECT 'hour', count(*), avg(n), max(n), min(n) FROM h"""


def _top_sql(key: str, k: int) -> str:
    return f"""WITH {STRICT_CTE},
g AS (SELECT {key}, count(*) AS lines FROM strict GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY lines DESC, {key}) AS INT) AS rank, {key}, lines FROM g
ORDER BY rank LIMIT {k}"""


TOP_LOG_TAGS_SQL = _top_sql("tag", 10)
TOP_LOG_PIDS_SQL = _top_sql("pid", 10)
BUSIEST_LOG_MINUTES_SQL = _top_sql("minute", 50)


def log_counts_by_hour_level(spark, base):
    """Strictly parsed lines per (hour of day, level), dates merged."""
    return L.counts_by(L.parse_strict(_lines(spark, base)), ["hour", "level"])


def log_counts_by_calendar_hour(spark, base, year: int = 2023):
    """Lines per calendar hour (``yyyy-MM-dd HH``) from the positional parser with a supplied year."""
    parsed = L.parse_positional(_lines(spark, base), year).where(F.col("minute_ts").isNotNull())
    return L.counts_by(parsed.withColumn("hour_ts", F.substring("minute_ts", 1, 13)), ["hour_ts"])


LOG_COUNTS_BY_HOUR_LEVEL_SQL = f"WITH {STRICT_CTE} SELECT hour, level, count(*) AS lines FROM strict GROUP BY ALL"

LOG_COUNTS_BY_CALENDAR_HOUR_SQL = f"""WITH {POSITIONAL_CTE}
SELECT substr(minute_ts, 1, 13) AS hour_ts, count(*) AS lines FROM pos WHERE minute_ts IS NOT NULL GROUP BY 1"""


def log_message_patterns(spark, base):
    """The messages that flood the log, with their numbers left out."""
    return L.message_patterns(read_table(spark, base, "log_lines"))


LOG_MESSAGE_PATTERNS_SQL = rf"""WITH {STRICT_CTE},
texts AS (
  SELECT line_id, regexp_replace(regexp_replace(regexp_replace(value,
    '^\d{{2}}-\d{{2}}\s+\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}\s+\d+\s+\d+\s+[IWDEV]\s+[^:]+:', ''), '[0-9]+', '#', 'g'),
    '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS pattern
  FROM log_lines)
SELECT tag, pattern, count(*) AS lines, count(*) FILTER (level = 'E') AS errors, min(line_id) AS first_line, max(line_id) AS last_line
FROM strict JOIN texts USING (line_id) GROUP BY tag, pattern"""
