"""Read CSV files in the dialect used for report output."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, monotonically_increasing_id, when
from pyspark.sql.types import NumericType, StringType, StructType

# UTF-8 with a header and doubled quotes. Spark's defaults would trim whitespace, escape with
# backslashes, truncate timestamps to milliseconds and rewrite CRLF when detecting line endings.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header. Empty cells become null, and multiline values are supported.

    If ``schema`` is given, a mismatched header or value fails the read. Otherwise the schema is
    inferred, which requires an extra pass and converts all-digit IDs to numbers.
    Each file's line ending (LF or CRLF) is detected from its first line, and line breaks in quoted
    values are preserved. Detection also requires an extra pass unless ``lineSep`` is set in
    ``options``, which override the dialect defaults.
    """
    paths_by_line_sep = (
        {options["lineSep"]: [path]}
        if "lineSep" in options
        else _group_files_by_line_ending(spark, path)
    )

    def read_file_groups(**schema_options: object) -> list[DataFrame]:
        reader_options = {
            **CSV_DIALECT,
            "multiLine": True,
            "mode": "FAILFAST",
            **options,
        }
        reader = spark.read.options(**reader_options)
        return [
            reader.csv(paths, lineSep=line_sep, **schema_options)
            for line_sep, paths in paths_by_line_sep.items()
        ]

    if schema is None:
        schema = reduce(
            _union_with_type_widening, read_file_groups(inferSchema=True)
        ).schema
    return reduce(DataFrame.union, read_file_groups(schema=schema, enforceSchema=False))


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    in_first_split = col("_metadata.file_block_start") == 0
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        when(in_first_split, monotonically_increasing_id()).alias("n"),
        col("value").endswith("\r").alias("has_cr"),
    )
    files_df = lines_df.groupBy("file").agg(min_by("has_cr", "n"))
    groups: dict[str, list[str]] = {}
    # Safe to collect: one row per file is no larger than the file listing that any read keeps.
    for file_path, has_cr in sorted(files_df.collect()):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
        groups.setdefault("\r\n" if has_cr else "\n", []).append(escaped_path)
    return groups if len(groups) > 1 else {next(iter(groups), "\n"): [path]}


def _union_with_type_widening(one: DataFrame, other: DataFrame) -> DataFrame:
    """Union two DataFrames to infer a common schema.

    Spark widens numeric types automatically; other mismatched columns become null string columns.
    """
    string_cols = {
        a.name: lit(None).cast(StringType())
        for a, b in zip(one.schema, other.schema, strict=True)
        if a.dataType != b.dataType
        and not all(isinstance(f.dataType, NumericType) for f in (a, b))
    }
    return one.withColumns(string_cols).union(other.withColumns(string_cols))
