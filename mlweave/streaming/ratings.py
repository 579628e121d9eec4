"""Taking in star-rating text files as they arrive.

A file source hands each new file to one micro-batch.  The micro-batch writes,
once, the last valid rating of every user and product in its files, and the
lines that are not valid.  The current rating is the one from the last line of
the latest file over all micro-batches, so neither the order in which files arrive
nor a file that comes twice matters, and no micro-batch rewrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mlweave.sources.feedback import RATING_MAX, RATING_MIN
from mlweave.sources.files import number_lines
from mlweave.sources.landed import parse_rating_lines
from mlweave.sources.tables import write_once

SCHEMA = "user_id long, product_id long, rating double, file_name string, line_no int"


def last_ratings(rows: DataFrame) -> DataFrame:
    """Per user and product the rating on the highest line of the file whose name
    comes last; names start with the file's date."""
    last = F.max(F.struct("file_name", "line_no", "rating")).alias("_last")
    return rows.groupBy("user_id", "product_id").agg(last).select(
        "user_id", "product_id", "_last.rating", "_last.file_name", "_last.line_no")


def take_in_batch(out_dir: str):
    """The ``foreachBatch`` function of :func:`start_rating_intake`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("_at", F.monotonically_increasing_id()), "path").persist()
        parsed = parse_rating_lines(lines, ("file_name", "line_no"), (RATING_MIN, RATING_MAX))
        write_once(parsed.rejects, f"{out_dir}/quarantine/batch_id={batch_id}")
        write_once(last_ratings(parsed.rows), f"{out_dir}/ratings/batch_id={batch_id}")
        lines.unpersist()

    return process


def start_rating_intake(spark: SparkSession, folder: str, out_dir: str, available_now: bool = True,
                        interval: str = "20 seconds", files_per_trigger: int = 100) -> StreamingQuery:
    """Read new files of ``user,product,rating`` lines in ``folder`` into
    ``<out_dir>/ratings``, and lines that are not valid, with file name, line
    number and reason, into ``<out_dir>/quarantine``.

    The stream's progress lies in ``<out_dir>/checkpoint``: a restart reads every
    file once, and a run without new files writes nothing."""
    out_dir = out_dir.rstrip("/")
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger)
             .option("recursiveFileLookup", "true").load(folder)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_start")))
    writer = lines.writeStream.foreachBatch(take_in_batch(out_dir)).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_file_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rating of every user and product in the files taken in."""
    return last_ratings(spark.read.schema(SCHEMA).parquet(f"{out_dir.rstrip('/')}/ratings"))
