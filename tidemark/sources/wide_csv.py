"""Wide CSV files held as lines: one column per series, one line per period.

Input rows are ``(file_name, line_no, line)``.  The header (line 1) is split
once per file and joined to that file's data lines; with adaptive execution a
very large file is split across tasks by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import period_kind, period_start
from tidemark.functions.values import parse_number, trim_space

INT_PATTERN = r"^[+-]?[0-9]+$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def clean_line(line: Column) -> Column:
    """The line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def clean_field(field: Column) -> Column:
    """A field trimmed of white space, without one pair of surrounding quotes."""
    return _unquote(trim_space(field))


def _unquote(text: Column) -> Column:
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.when(quoted, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def split_fields(line: Column) -> Column:
    """Cleaned fields of a line, split on commas."""
    return F.transform(F.split(clean_line(line), ",", -1), clean_field)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (cleaned fields of line 1)."""
    return lines.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1) that are not empty, split into fields."""
    body = lines.where((F.col("line_no") > 1) & (clean_line(F.col("line")) != ""))
    return body.select("file_name", "line_no", split_fields(F.col("line")).alias("fields"))


def dataset_name(file_name: Column) -> Column:
    """The data set a file holds: its name without the '.csv' ending."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def wide_to_points(lines: DataFrame) -> DataFrame:
    """One point per numeric cell under a named header column.

    metric is the file's data set name; series the header name, case and dots
    kept; ts the start of the line's period (month or quarter label); cells
    that are '-', empty, absent or not finite numbers give no point, and
    lines with another kind of label give none.
    """
    data = data_lines(lines).join(headers(lines), on="file_name")
    label = F.element_at("fields", 1)
    data = data.withColumn("ts", period_start(label)).where(F.col("ts").isNotNull())
    cells = data.select(
        "file_name", "line_no", "ts", "header",
        F.posexplode("fields").alias("_pos", "cell"),
    ).where(F.col("_pos") >= 1)
    name = F.try_element_at("header", F.col("_pos") + 1)
    return cells.select(
        dataset_name(F.col("file_name")).alias("metric"),
        name.alias("series"),
        F.col("line_no").cast("int").alias("line_no"),
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "ts",
        parse_number(F.col("cell")).alias("value"),
    ).where(F.col("series").isNotNull() & (F.col("series") != "") & F.col("value").isNotNull())


def period_labels(lines: DataFrame) -> DataFrame:
    """Distinct period labels of the data lines with their period and start."""
    labels = lines.where(F.col("line_no") > 1).select(
        F.element_at(split_fields(F.col("line")), 1).alias("label")
    ).where(F.col("label").isNotNull() & (F.col("label") != "")).distinct()
    return labels.select("label", period_kind(F.col("label")).alias("period"), period_start(F.col("label")).alias("ts"))


def column_types(lines: DataFrame) -> DataFrame:
    """Type a header-and-infer CSV read would give each column of each file.

    Over the present cells (not empty, not '-') of all data lines: 'int' when
    all are 32-bit integers, 'bigint' when all are 64-bit integers, 'double'
    when all are finite numbers, else 'string'; 'string' with no present cell.
    Absent cells of short lines count as missing.
    """
    data = data_lines(lines).join(headers(lines), on="file_name")
    cells = data.select(
        "file_name", "fields",
        F.posexplode("header").alias("_pos", "name"),
    ).select(
        "file_name", "_pos", "name",
        F.try_element_at("fields", F.col("_pos") + 1).alias("cell"),
    )
    cell = F.col("cell")
    present = cell.isNotNull() & (cell != "") & (cell != "-")
    as_long = F.when(cell.rlike(INT_PATTERN), cell.try_cast("long"))
    is_int32 = as_long.isNotNull() & as_long.between(INT32_MIN, INT32_MAX)
    is_int64 = as_long.isNotNull()
    is_number = parse_number(cell).isNotNull()
    per_col = cells.groupBy("file_name", "_pos").agg(
        F.first("name").alias("name"),
        F.sum(present.cast("long")).alias("n_present"),
        F.sum((~present).cast("long")).alias("n_missing"),
        F.bool_and(~present | is_int32).alias("all_int"),
        F.bool_and(~present | is_int64).alias("all_bigint"),
        F.bool_and(~present | is_number).alias("all_double"),
    )
    kind = (
        F.when(F.col("n_present") == 0, F.lit("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    # Files with a header and no data line still list their columns.
    heads = headers(lines).select("file_name", F.posexplode("header").alias("_pos", "name"))
    full = heads.join(per_col.drop("name"), on=["file_name", "_pos"], how="left")
    return full.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "name",
        F.when(F.col("n_present").isNull(), F.lit("string")).otherwise(kind).alias("type"),
        F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
    )


def read_csv_file(spark, path: str) -> DataFrame:
    """One wide CSV file (or a folder of files with the same header) read
    with Spark's CSV reader: header line, inferred column types, '-' as a
    missing cell, white space around cells ignored."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", "-")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def table_to_points(table: DataFrame, metric: str, label: str | None = None) -> DataFrame:
    """Points of a wide table: one per numeric cell, metric ``metric``,
    series the column name, ts the start of the row's period label (the
    first column unless ``label`` names another).  Missing, non-numeric and
    non-finite cells and rows with another kind of label give no point."""
    label = label or table.columns[0]
    values = [c for c in table.columns if c != label]
    long = table.select(
        period_start(F.col(label).cast("string")).alias("ts"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in values],
    ).unpivot("ts", [F.col(f"`{c}`") for c in values], "series", "cell")
    return long.select(
        F.lit(metric).alias("metric"),
        "series",
        "ts",
        parse_number(F.col("cell")).alias("value"),
    ).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
