"""Pre-load checks on raw files for schema drift and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.times import parse_export_time, seconds_between
from stampcard.operators.asof import max_before
from stampcard.sources.csv_records import unquote_field, split_fields
from stampcard.sources.log_lines import parse_valid_requests
from stampcard.sources.scratch import materialize


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each CSV file.

    All records with the header's field count are checked, so a single type mismatch makes a column
    ``text``. Records are pre-aggregated by field count before the join with the headers.
    """
    column_keys = ["file_name", "width", "position"]
    value = F.col("value")
    cells = (
        lines.withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "*", "size(fields) AS width", "posexplode(fields) AS (position, field)"
        )
        .withColumn("value", unquote_field(F.col("field")))
    )
    type_counts = (
        cells.filter("line_no > 1")
        .groupBy(*column_keys)
        .agg(
            F.count(value).alias("filled_values"),
            F.count_if(value.isNull()).alias("null_values"),
            F.count(numeric_id(value)).alias("integers"),
            F.count(parse_export_time(value)).alias("times"),
        )
    )
    inferred_type = """
        CASE filled_values WHEN 0 THEN 'text' WHEN integers THEN 'integer'
                           WHEN times THEN 'timestamp' ELSE 'text' END AS inferred_type"""
    return (
        cells.filter("line_no = 1")
        .join(type_counts, column_keys, "left")
        .fillna(0, ["filled_values", "null_values"])
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "value AS column_name",
            inferred_type,
            "filled_values",
            "null_values",
        )
    )


def measure_delivery_lateness(
    lines: DataFrame, allowance_seconds: Sequence[int]
) -> DataFrame:
    """Count the valid log lines that each watermark delay would drop, and the users affected.

    Lateness is the gap from a line's event time to the max event time of all earlier deliveries.
    """
    requests = parse_valid_requests(lines, "delivered_at")
    deliveries = materialize(
        requests.groupBy("delivered_at").agg(F.max("event_time").alias("newest_event"))
    )
    prior_max_event_times = max_before(deliveries, "delivered_at", "newest_event")
    watermark_delays = sorted(set(allowance_seconds))
    lateness_stats = [
        F.struct(
            F.lit(delay).alias("allowance_seconds"),
            F.expr("coalesce(sum(lines), 0) AS good_lines"),
            F.expr(f"coalesce(sum(late_{delay}), 0) AS late_lines"),
            F.expr(f"count_if(late_{delay} > 0) AS late_users"),
        )
        for delay in watermark_delays
    ]
    return (
        requests.join(materialize(prior_max_event_times), "delivered_at")
        .withColumn("lateness", seconds_between("event_time", "newest_event"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("lines"),
            *[
                F.expr(f"count_if(lateness > {delay}) AS late_{delay}")
                for delay in watermark_delays
            ],
        )
        .agg(F.array(*lateness_stats).alias("findings"))
        .select(F.inline("findings"))
    )
