"""Loading CSV files as they arrive, each file exactly once, across stops and restarts.

A Structured Streaming file source watches the delivery folder; its checkpoint
records which file names were taken in which micro-batch, so a restart resumes
after the last committed batch and a file name is never read twice (a new name
with an old body is a new file and is loaded). Each micro-batch keeps whole
files only: a file with a malformed record is set aside with its counts. The
batch output is written under its own batch number, replacing any earlier
attempt of the same batch, so a batch replayed after a crash lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petstar.schema import RAW_COLUMNS
from petstar.sources.csv_files import MAX_FILE_AGE, drop_rejected, malformed_files, stream_records
from petstar.sources.files import copy_under_visible_names


def _batch_writer(table_dir: str, rejected_dir: str, broadcast_limit: int, source_dir: str, copies: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = malformed_files(batch).persist()
        n = rejected.count()
        rows = drop_rejected(batch, rejected.select("file_name"), n, broadcast_limit)
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{rejected_dir}/batch_id={batch_id}")
        rejected.unpersist()
        batch.unpersist()
        copy_under_visible_names(batch.sparkSession, source_dir, copies)

    return write


def start_csv_loader(spark: SparkSession, source_dir: str, table_dir: str, rejected_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int = 100,
                     available_now: bool = True, broadcast_limit: int = 100_000,
                     max_file_age: str = MAX_FILE_AGE) -> StreamingQuery:
    """Start loading the CSV files of ``source_dir`` into the raw table at ``table_dir``.

    With ``available_now`` the query takes every file present and stops;
    otherwise it keeps watching the folder. Run it again with the same
    ``checkpoint_dir`` to continue where the last run stopped. Files that Spark passes over because of
    their names are copied to a folder beside ``checkpoint_dir`` and loaded from there.
    """
    copies = f"{checkpoint_dir.rstrip('/')}-passed-over"
    records = stream_records(spark, source_dir, copies, max_files_per_trigger, max_file_age)
    writer = (records.writeStream
              .foreachBatch(_batch_writer(table_dir, rejected_dir, broadcast_limit, source_dir, copies))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw table written by the loader: the 50 raw columns of every loaded record."""
    return spark.read.parquet(table_dir).select(*RAW_COLUMNS)


def rejected_files(spark: SparkSession, rejected_dir: str) -> DataFrame:
    """Files the loader set aside: file_name, records, bad_records, batch_id."""
    return spark.read.parquet(rejected_dir).select(
        "file_name", "records", "bad_records", F.col("batch_id").cast("bigint"))
