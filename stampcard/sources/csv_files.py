"""Read and write staging CSV files, and explore other CSV files using schema inference."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import format_timestamp, instant_to_utc
from stampcard.sources.filesystem import NO_SUCCESS_MARKER

# RFC 4180 quoting, a header in every file, no whitespace trimming, and whole-second timestamps.
STAGING_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Values may contain line breaks, so the files are not splittable. This limit keeps them small.
MAX_RECORDS_PER_FILE = 1_000_000


def write_staged_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a staging folder, writing nulls as empty fields and empty strings as ``""``."""
    writer = df.write.options(**STAGING_CSV_OPTIONS, **NO_SUCCESS_MARKER)
    writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).mode("overwrite").csv(
        folder
    )


def read_staged_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read staged files by column position, preserving strings exactly as written."""
    # The reader parses both unquoted empty fields and ``nullValue`` as null. Using a sentinel that
    # appears in no file keeps quoted empty strings distinct from null.
    return (
        spark.read.schema(schema)
        .options(
            **STAGING_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )
        .csv(folder)
    )


def read_inferred_csv(
    spark: SparkSession, path: str, time_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring their types.

    ``int`` columns are widened to ``bigint``, and ``time_columns`` are returned as UTC strings in
    whole seconds. Schema inference needs an extra pass over the files, so regular loads use
    ``stampcard.ingest.staged_load`` instead.
    """
    df = spark.read.options(
        header=True, inferSchema=True, escape='"', timeZone="UTC"
    ).csv(path)
    dtypes = dict(df.dtypes)
    for name in time_columns:
        if (
            dtypes.get(name) != "timestamp"
            and not df.filter(F.isnotnull(name)).isEmpty()
        ):
            raise ValueError(f"{name} is not a column of times in {path}")
    bigint_cols = {
        name: df[name].cast("bigint")
        for name, dtype in dtypes.items()
        if dtype == "int"
    }
    utc_cols = {
        name: format_timestamp(instant_to_utc(df[name].cast("timestamp")))
        for name in time_columns
    }
    return df.withColumns({**bigint_cols, **utc_cols})
