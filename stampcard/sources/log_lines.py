"""Parse raw request log lines: ``time method path user``, delimited by single spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.times import parse_log_time
from stampcard.sources.parsed import get_accepted_rows, with_parse_result
from stampcard.sources.schemas import HTTP_LOG

# Output of ``classify_log_lines``. Partitioning by ``outcome`` separates valid and invalid lines.
CLASSIFIED_LINES_SCHEMA = (
    f"{HTTP_LOG.ddl}, file_name string, line string, reason string, outcome string"
)
IS_LOADED = "outcome = 'loaded'"
IS_QUARANTINED = "outcome = 'quarantined'"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the ``http_log`` columns, with a rejection ``reason`` if invalid.

    The reason is ``missing_field`` if any of the first four fields is missing or empty, otherwise
    ``bad_time`` if the first is not a valid ISO-8601 timestamp with an offset. Extra fields are
    ignored. Also supports streaming DataFrames.
    """
    fields = F.col("fields")
    has_missing_field = (F.size(fields) < 4) | F.array_contains(fields, "")
    split_df = lines.withColumn("fields", F.slice(F.split("line", " ", 5), 1, 4))
    return with_parse_result(
        split_df.withColumn("event_time", parse_log_time(F.get(fields, 0))),
        reason=F.when(has_missing_field, "missing_field").when(
            F.isnull("event_time"), "bad_time"
        ),
        event_time=F.col("event_time"),
        http_method=F.get(fields, 1),
        http_path=F.get(fields, 2),
        user_id=F.get(fields, 3),
    ).drop("fields")


def parse_valid_requests(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid lines as ``http_log`` rows, passing through any ``extra_columns``."""
    return get_accepted_rows(parse_log_lines(lines), HTTP_LOG, *extra_columns)


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Tag valid and invalid lines with an ``outcome`` so both can be written in a single pass."""
    return parse_log_lines(lines).selectExpr(
        *[f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in HTTP_LOG.columns],
        "file_name",
        "line",
        "reason",
        "IF(reason IS NULL, 'loaded', 'quarantined') AS outcome",
    )
