"""Convert raw log files to Avro."""

from pyspark.sql import DataFrame, SparkSession

from stampcard.sources.avro import read_log_records, stage_avro_and_split_rejects
from stampcard.sources.filesystem import Location
from stampcard.sources.log_lines import parse_log_lines
from stampcard.sources.text import read_lines


def convert_log_to_avro(
    spark: SparkSession, log_dir: str, avro_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Convert the text files in ``log_dir`` to Avro with UTC timestamps and return the records.

    Rejected lines go to ``quarantine_dir``, which defaults to a sibling of ``avro_dir``. The job
    fails before writing if either directory exists, so earlier output is never overwritten. Input
    is read once with no shuffle, and ``avro_dir`` is published only once it is complete.
    """
    quarantine_dir = quarantine_dir or f"{avro_dir.rstrip('/')}_quarantine"
    for directory in (avro_dir, quarantine_dir):
        if Location(spark, directory).exists():
            raise FileExistsError(f"{directory} exists already")
    staged_dir, rejects = stage_avro_and_split_rejects(
        parse_log_lines(read_lines(spark, log_dir)), avro_dir
    )
    rejects.write.parquet(quarantine_dir)
    staged_dir.move_to(Location(spark, avro_dir))
    return read_log_records(spark, avro_dir)
