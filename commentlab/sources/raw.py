"""Readers for the raw deliveries: JSON-line dumps (plain or bzip2, which
Hadoop splits, so one large file is still read in parallel) and the
hand-label CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentlab.schemas import COMMENTS, LABEL_COLUMNS, SUBMISSIONS

RAW_LINE = "raw_line"


def read_json_lines(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """JSON lines with the declared schema, or with one inferred from every
    line when schema is None.  A field missing from a line is NULL; text is
    kept byte for byte.  With a declared schema, a malformed line stops the
    job; read_damaged_json_lines sets such lines aside."""
    if schema is not None:
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return spark.read.option("samplingRatio", 1.0).option("primitivesAsString", False).json(path)


def read_damaged_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per line, with a column `raw_line`: NULL for a good line, the
    line's text for one that is not one complete JSON object (an empty line, two
    objects, a list) or has a value that does not fit its column.  All other
    columns of such a row are NULL.

    The parser stops at the end of the first value, so each line is also parsed
    inside a list and inside an object: text after it breaks one of the two."""
    apart = StructType([*schema.fields]).add(RAW_LINE, "string")
    line = F.col("value")
    inside_list = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")
    inside_object = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), "line string")["line"]
    alone = line.rlike(r"^[ \t]*\{") & (F.size(inside_list) == 1) & inside_object.isNotNull()
    parsed = F.from_json(line, apart, {"columnNameOfCorruptRecord": RAW_LINE})
    lines = spark.read.text(path).select("value", parsed.alias("row"), F.coalesce(alone, F.lit(False)).alias("alone"))
    good = F.col("alone") & F.col("row").isNotNull() & F.col(f"row.{RAW_LINE}").isNull()
    return lines.select(*(F.when(good, F.col(f"row.{c}")).alias(c) for c in schema.names), F.when(~good, F.col("value")).alias(RAW_LINE))


def read_comments_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_json_lines(spark, path, COMMENTS)


def read_submissions_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_json_lines(spark, path, SUBMISSIONS)


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The label file with its header: column names come from the header,
    every column is a string (no type inference), values are not trimmed,
    and an empty field is NULL.  A quoted field may hold commas, line breaks
    and doubled quotes.  The usual label columns come first."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    known = [c for c in LABEL_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def write_json_lines(df: DataFrame, path: str, compression: str | None = "bzip2") -> None:
    """Export a table as JSON lines with NULL fields left out."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", True)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_labels_csv(df: DataFrame, path: str) -> None:
    """Export labels as one CSV file with a header; NULL is an empty field,
    the empty string is written quoted and surrounding spaces are kept."""
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
