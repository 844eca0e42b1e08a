"""Read and write the request log as Avro. The record schema is defined in ``http_log.avsc``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import parse_record_time, format_timestamp
from stampcard.sources.filesystem import NO_SUCCESS_MARKER, Location
from stampcard.sources.parsed import (
    QUARANTINE_SCHEMA,
    get_accepted_rows,
    get_rejected_lines,
    with_parse_result,
)
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.warehouse import create_empty_df

# Spark ships this format in its SQL module. Only the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

RECORD_SCHEMA = files(__package__).joinpath("http_log.avsc").read_text()
RECORD_COLUMNS = (
    "timestamp string, http_method string, http_path string, user_id string"
)


def to_log_records(requests: DataFrame) -> DataFrame:
    """Convert ``http_log`` rows to the Avro record schema."""
    return requests.select(
        format_timestamp("event_time").alias("timestamp"),
        "http_method",
        "http_path",
        "user_id",
    )


def write_log_avro(
    requests: DataFrame, folder: str, mode: str = "errorifexists"
) -> None:
    """Write ``http_log`` rows as Avro records, without a success marker."""
    writer = to_log_records(requests).write.format(AVRO_FORMAT).mode(mode)
    writer.options(avroSchema=RECORD_SCHEMA, **NO_SUCCESS_MARKER).save(folder)


def read_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the Avro records under ``folder``.

    Fields are resolved by name in each file, so field order and extra fields are ignored.
    """
    reader = spark.read.format(AVRO_FORMAT).schema(RECORD_COLUMNS)
    return reader.option("recursiveFileLookup", True).load(folder)


def stage_avro_and_split_rejects(
    parsed: DataFrame, target_folder: str
) -> tuple[Location, DataFrame]:
    """Stage valid parsed log lines as Avro and split off the rejected ones in a single pass.

    Returns a staging folder, ready to be renamed to ``target_folder``, and the rejected lines (see
    ``get_rejected_lines``). Data is staged under the target's parent folder. Rejected lines reuse
    the Avro record's four string fields so that both outputs share one write.
    """
    spark = parsed.sparkSession
    is_valid = F.isnull("reason")
    temp_folder = Location(spark, f"{target_folder}/..").new_temporary_folder(
        "converting"
    )
    parsed.select(
        F.when(is_valid, format_timestamp("event_time")).alias("timestamp"),
        F.when(is_valid, F.col("http_method"))
        .otherwise(F.col("reason"))
        .alias("http_method"),
        F.when(is_valid, F.col("http_path"))
        .otherwise(F.col("line"))
        .alias("http_path"),
        F.when(is_valid, F.col("user_id"))
        .otherwise(F.col("file_name"))
        .alias("user_id"),
        is_valid.alias("good"),
    ).write.save(
        temp_folder,
        AVRO_FORMAT,
        "append",
        "good",
        avroSchema=RECORD_SCHEMA,
        **NO_SUCCESS_MARKER,
    )
    partitions = Location(spark, temp_folder).names()
    if "good=true" not in partitions:
        write_log_avro(create_empty_df(spark, HTTP_LOG.ddl), f"{temp_folder}/good=true")
    rejected_lines = create_empty_df(spark, QUARANTINE_SCHEMA)
    if "good=false" in partitions:
        rejected_records = read_log_records(spark, f"{temp_folder}/good=false")
        rejected_lines = get_rejected_lines(
            rejected_records.toDF("timestamp", "reason", "line", "file_name")
        )
    return Location(spark, f"{temp_folder}/good=true"), rejected_lines


def parse_log_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records under ``folder`` as parsed lines, rejecting unparseable timestamps.

    Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC or ISO-8601 with an offset, and are truncated to
    whole seconds. A record without a timestamp is accepted with a null ``event_time``.
    """
    records = read_log_records(spark, folder)
    lines = records.select(
        "*",
        parse_record_time(F.col("timestamp")).alias("event_time"),
        F.col("_metadata.file_name").alias("file_name"),
        F.concat_ws(" ", *records.columns).alias("line"),
    )
    reason = F.when(F.isnotnull("timestamp") & F.isnull("event_time"), "bad_time")
    return with_parse_result(lines, reason, event_time=F.col("event_time"))


def read_log_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records under ``folder`` as ``http_log`` rows."""
    return get_accepted_rows(parse_log_avro(spark, folder), HTTP_LOG)
