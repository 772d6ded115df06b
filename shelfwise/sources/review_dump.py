"""Loading raw review dump lines (one JSON object per line) into typed review rows.

Lines are parsed with ``from_json`` and an explicit all-string schema, so a number written as
a string, or a string where a number was expected, never fails the whole line: values are cast
afterwards with ``try_cast``. Single-quoted names and strings are accepted; Python literals
(``None``, ``u'...'``), truncated lines, blank lines and junk land in the quarantine with their
line_id, file name and raw text. Parsed rows plus quarantined lines always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfwise.functions.text import as_number

DUMP_FIELDS = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary",
               "unixReviewTime"]
CORRUPT = "_corrupt"
DUMP_SCHEMA = StructType([StructField(f, StringType(), True) for f in DUMP_FIELDS]
                         + [StructField(CORRUPT, StringType(), True)])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "true"}

# Set into an outer object, a line leaves what stands behind it readable only if it is one whole value.
WHOLE = StructType([StructField("row_", StringType(), True), StructField("end_", StringType(), True)])

REVIEW_ROW_COLUMNS = ["line_id", "user_id", "item_id", "user_name", "helpful", "review_text", "summary",
                      "rating", "reviewed_at"]


def _epoch_seconds(c) -> F.Column:
    return F.coalesce(F.timestamp_seconds(c.try_cast("bigint")), F.timestamp_seconds(c.try_cast("double")))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed fields and an ``ok`` flag."""
    j = F.from_json("line", DUMP_SCHEMA, JSON_OPTIONS)
    parsed = lines.select("line_id", "file_name", "line", j.alias("j"))
    ok = (F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull()
          & F.col("j.reviewerID").isNotNull() & F.col("j.asin").isNotNull()
          & (F.from_json(F.concat(F.lit('{"row_": '), "line", F.lit(', "end_": 1}')), WHOLE, {"allowSingleQuotes": "true"})["end_"] == "1"))
    helpful = F.transform(F.from_json(F.col("j.helpful"), ArrayType(StringType())), lambda x: x.try_cast("int"))
    return parsed.select(
        "line_id", "file_name", "line", F.coalesce(ok, F.lit(False)).alias("ok"),
        F.col("j.reviewerID").alias("user_id"), F.col("j.asin").alias("item_id"),
        F.col("j.reviewerName").alias("user_name"), helpful.alias("helpful"),
        F.col("j.reviewText").alias("review_text"), F.col("j.summary").alias("summary"),
        as_number(F.col("j.overall")).alias("rating"),
        _epoch_seconds(F.col("j.unixReviewTime")).alias("reviewed_at"),
    )


def load_review_dump(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(review rows keyed by line_id, quarantined lines with line_id, file_name and raw text)."""
    parsed = parse_review_lines(lines)
    good = parsed.where("ok").select(*REVIEW_ROW_COLUMNS)
    bad = parsed.where(~F.col("ok")).select("line_id", "file_name", "line")
    return good, bad


def read_dump_files(spark, path: str) -> DataFrame:
    """Raw lines of review dump files (plain or gzip text, one review per line) as
    (line_id, file_name, line), ready for ``load_review_dump``.

    A line ends only at a line feed. A dump kept in several files lies in a folder ``file_name=<its name>``;
    any other file is a dump of its own. line_id is unique within one read; for gzip files, which Spark never
    splits, it is the file's partition number and the line's position in the file, so an unchanged set of files
    reads back with the same ids."""
    raw = spark.read.text(path, lineSep="\n")
    name = F.col("_metadata.file_name")
    if "file_name" in raw.columns:
        raw, name = spark.read.schema("value string, file_name string").text(path, lineSep="\n"), F.col("file_name")
    return raw.select(F.monotonically_increasing_id().alias("line_id"), name.alias("file_name"), F.col("value").alias("line"))
