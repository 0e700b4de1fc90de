"""The text files that collectors write while the database is out of reach: ``time;tag;value;unit``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.cumulative import with_global_row_number

OK = "ok"

HEADER = "time;tag;value;unit"

# An ISO 8601 timestamp with seconds, up to six fractional digits, and Z or an offset of at most 18 hours.
TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))\z"
)
# A plain decimal that fits the source's DECIMAL(18,6).
VALUE_PATTERN = r"^-?\d{1,12}(\.\d{1,6})?\z"


def read_spool_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under ``path``, assigning a ``spool_id`` ordered by file name and then by line."""
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("raw_text"),
        )
    )
    numbered_df = with_global_row_number(lines_df, ["file_name", "block", "line"])
    return numbered_df.select(
        F.col("position").alias("spool_id"), "file_name", "raw_text"
    )


def parse_spool(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_text`` into the four reading columns and add a validation ``outcome``.

    The outcome is ok, or the first failed check: blank, header, bad_fields, bad_time, bad_tag or bad_value.
    Reading columns are null for invalid lines. Nothing is trimmed or repaired, since a corrupt line cannot be trusted.
    """
    raw_text = F.col("raw_text")
    time, tag, value, unit = (F.get("_fields", index) for index in range(4))
    outcome = (
        F.when(raw_text.isNull() | (raw_text == ""), "blank")
        .when(raw_text == HEADER, "header")
        .when(F.size("_fields") != 4, "bad_fields")
        .when(F.col("_instant").isNull(), "bad_time")
        .when(tag == "", "bad_tag")
        .when(~value.rlike(VALUE_PATTERN), "bad_value")
        .otherwise(OK)
    )
    reading_cols = {
        "time": F.col("_instant"),
        "tag": tag,
        "value": value.try_cast("double"),
        "unit": unit,
    }
    return (
        lines_df.withColumn("_fields", F.split(raw_text, ";"))
        .withColumn(
            "_instant", F.when(time.rlike(TIME_PATTERN), time.try_cast("timestamp"))
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(F.col("outcome") == OK, column)
                for name, column in reading_cols.items()
            }
        )
        .drop("_fields", "_instant")
    )
