"""File sources and sinks: CSV, text lines, delimited fields, JSON and Parquet.

Readers declare their schema (inference is opt-in) and stay lazy; writers
always take an explicit destination and never delete anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (FloatType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

CLICKSTREAM_SCHEMA = StructType([
    StructField("event_time", TimestampType()), StructField("event_type", StringType()),
    StructField("product_id", IntegerType()), StructField("category_id", LongType()),
    StructField("category_code", StringType()), StructField("brand", StringType()),
    StructField("price", FloatType()), StructField("user_id", IntegerType()), StructField("user_session", StringType()),
])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
                   time_zone: str = "UTC", sep: str = ",") -> DataFrame:
    """CSV with a header and a declared schema.

    Timestamps use Spark's default parser, which accepts both
    ``yyyy-MM-dd HH:mm:ss[.ffffff]`` and the same followed by a zone such as
    ``UTC``; times without a zone are read in ``time_zone``.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("timeZone", time_zone)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and no schema: every column as text.

    Fields may hold separators, doubled quotes and line breaks. Because of the
    line breaks a file is read by one task, so large exports should be many files.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).csv(path))


# Type -> how its values are written. Tried in this order; a value must also be in the type's range.
INFERRED_TYPES = {"int": r"^[+-]?[0-9]+$", "bigint": r"^[+-]?[0-9]+$",
                  "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"}


def column_profile(text: DataFrame) -> DataFrame:
    """Type and completeness of every text column: position, column_name, type, filled, missing.

    The type is the first of int, bigint and double that reads every filled value, else string, which is also the
    type of a column without values. All columns are judged in one pass that keeps a few counts for each.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        counts.append(F.count_if(value != "").alias(f"filled_{i}"))
        for kind, pattern in INFERRED_TYPES.items():
            counts.append(F.count_if(value.rlike(pattern) & value.try_cast(kind).isNotNull()).alias(f"{kind}_{i}"))
    columns = []
    for i, name in enumerate(text.columns):
        filled, found = F.col(f"filled_{i}"), F.lit("string")
        for kind in reversed(INFERRED_TYPES):
            found = F.when((filled > 0) & (F.col(f"{kind}_{i}") == filled), kind).otherwise(found)
        columns.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), found.alias("type"),
                                filled.alias("filled"), (F.col("rows") - filled).alias("missing")))
    return text.agg(*counts).select(F.inline(F.array(*columns)))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and the column types of :func:`column_profile`; empty fields are NULL."""
    text = read_csv_text(spark, path)
    types = {r["column_name"]: r["type"] for r in column_profile(text).collect()}  # one row for each column
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(types[c]).alias(c) for c in text.columns])


def profile_csv_exports(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Column profiles of several CSV exports, given as name -> path; ``source`` is the name."""
    profiles = [column_profile(read_csv_text(spark, path)).select(F.lit(name).alias("source"), "*")
                for name, path in exports.items()]
    result = profiles[0]
    for more in profiles[1:]:
        result = result.unionByName(more)
    return result


def read_csv_permissive(spark: SparkSession, path: str, schema: StructType,
                        corrupt_col: str = "_corrupt_record", multiline: bool = True) -> DataFrame:
    """Quoted CSV (quote and escape both ``"``) that keeps malformed rows.

    The corrupt-record column is declared in the schema so malformed rows are
    flagged instead of failing the read.
    """
    full = StructType(list(schema.fields) + [StructField(corrupt_col, StringType(), True)])
    return (
        spark.read.schema(full)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_col)
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def split_fields(line: F.Column, sep: str, fields: Sequence[tuple[int, str, str]], drop_trailing_empty: bool = True):
    """Positional fields of a delimited line as typed columns.

    ``fields`` lists ``(index, name, type)``; a missing field or a value that
    does not cast gives NULL.
    """
    import re

    parts = F.split(line, re.escape(sep), -1)
    if drop_trailing_empty:
        parts = F.split(F.regexp_replace(line, f"(?:{re.escape(sep)})+$", ""), re.escape(sep), -1)
    cols = []
    for idx, name, typ in fields:
        raw = F.get(parts, idx)
        cols.append((raw if typ == "string" else F.trim(raw).try_cast(typ)).alias(name))
    return cols


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType, partitions: int | None = 200) -> DataFrame:
    """One-off CSV to Parquet conversion, replacing earlier output at ``dst``."""
    df = read_csv_typed(spark, src, schema)
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.schema(schema).parquet(dst)


def write_text_counts(df: DataFrame, path: str, key: str = "key", count: str = "count", style: str = "colon") -> None:
    """Write ``key: count`` lines (or ``(key, count)`` tuples), busiest first, ties by key."""
    if style == "colon":
        line = F.format_string("%s: %d", F.col(key), F.col(count))
    else:
        line = F.format_string("('%s', %d)", F.col(key), F.col(count))
    (df.orderBy(F.col(count).desc(), F.col(key).asc()).select(line.alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


def sanitize_text(col: F.Column) -> F.Column:
    """Make free text safe for a naive CSV reader: ``"`` becomes ``'`` and ``,`` becomes ``;``."""
    return F.translate(col, '",', "';")


def export_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Write a small report as one CSV file with a header row."""
    out = df
    if header:
        out = df.toDF(*header)
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write records as JSON Lines (one file for a small report)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def sql_query(spark: SparkSession, views: dict[str, DataFrame], text: str) -> DataFrame:
    """Run SQL over ``views``, given as name -> table; the caller's own views of these names stay as they are."""
    earlier = {name: spark.table(name) for name in views if spark.catalog.tableExists(name)}
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    result = spark.sql(text)
    for name in views:
        spark.catalog.dropTempView(name)
    for name, frame in earlier.items():
        frame.createOrReplaceTempView(name)
    return result


def write_partitioned(df: DataFrame, base: str, ts_col: str, array_cols: Sequence[str] = ()) -> None:
    """Append Snappy Parquet under ``year=/month=/day=`` (zero-padded, UTC date of ``ts_col``).

    Array columns are stored as JSON text, ``[]`` when absent; a timestamp that
    does not parse gives NULL partition values.
    """
    from tessera.functions.time import utc_format

    ts = F.try_to_timestamp(F.col(ts_col).cast("string"))
    out = df
    for c in array_cols:
        out = out.withColumn(c, F.coalesce(F.to_json(F.col(c)), F.lit("[]")))
    out = (out.withColumn("year", utc_format(ts, "yyyy")).withColumn("month", utc_format(ts, "MM"))
           .withColumn("day", utc_format(ts, "dd")))
    out.write.mode("append").option("compression", "snappy").partitionBy("year", "month", "day").parquet(base)


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files found recursively under ``root``: name, path, size and modification time (contents not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "path",
                        F.col("length").alias("size"), "modificationTime")
