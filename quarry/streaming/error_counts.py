"""ERROR entries per hour of event time, read in arrival order, with late entries dropped.

Entries are lines that start with [ERROR] and a real time. The watermark of an arriving entry
is 30 minutes behind the greatest event time of any entry that arrived strictly earlier; an
entry whose event time is below the watermark when it arrives is dropped and counted apart.
Only the first arrival of each (log_file, line_number) is considered.

Spark's built-in watermark advances only between micro-batches, which would make the
result depend on batch sizes. Here each micro-batch computes the exact per-row
watermark itself: the running maximum over earlier arrival instants inside the batch
(see ``running_max_before``), combined with the maximum carried from earlier batches.
The carried state (the maximum event time and the keys already seen) is written per
batch id next to the counts, and a batch reads only the state of lower batch ids, so a
replayed batch recomputes exactly the same output. Hours that the watermark has passed can
count no more errors; each batch appends those it finished to a table of their own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import running_max_before
from quarry.plans.logs import entry_fields
from quarry.session import scratch_path
from quarry.sources.files import table_path
from quarry.streaming.aggregates import watch_path
from quarry.sources.committed import require_missing

DELAY_MINUTES = 30
# An ERROR line up to the milliseconds of its time.
ERROR_PATTERN = r"^\[ERROR\] \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"


def error_entries(lines: DataFrame) -> DataFrame:
    """Key, arrival and event time of the lines that start with [ERROR] and a real time."""
    event_time = entry_fields()["event_time"]
    return (lines.filter(F.col("value").rlike(ERROR_PATTERN) & event_time.isNotNull())
            .select("log_file", "line_number", "received_at", event_time.alias("event_time")))


def classify_arrivals(entries: DataFrame, prior_max: Column | None = None,
                      seen: DataFrame | None = None, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """First arrivals of :func:`error_entries` with ``dropped`` set by the per-row watermark.

    ``prior_max`` is the greatest event time of entries from earlier input, and ``seen``
    the (log_file, line_number) keys that arrived earlier; both are empty for a whole
    table read at once.
    """
    instants = entries.groupBy("received_at").agg(F.max("event_time").alias("_m"))
    instants = running_max_before(instants, "received_at", "_m", "_before",
                                  F.date_trunc("minute", "received_at")).drop("_m")
    errors = entries.groupBy("log_file", "line_number").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("event_time", "received_at").alias("event_time"))
    if seen is not None:
        errors = errors.join(seen, ["log_file", "line_number"], "left_anti")
    before = F.col("_before") if prior_max is None else F.greatest(F.col("_before"), prior_max)
    watermark = before - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return (errors.join(instants, "received_at", "left")
            .withColumn("dropped", F.coalesce(F.col("event_time") < watermark, F.lit(False)))
            .drop("_before"))


def hourly_counts(classified: DataFrame) -> DataFrame:
    """Per event-time hour: counted and dropped ERROR entries."""
    return classified.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count(F.when(~F.col("dropped"), True)).alias("errors"),
        F.count(F.when(F.col("dropped"), True)).alias("dropped_late"))


def _read_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        require_missing(error)
        return None
    return df.filter(F.col("batch_id") < batch_id).drop("batch_id")


def _hour_totals(counts: DataFrame) -> DataFrame:
    """The per-batch counts of every hour summed, hours with errors only."""
    return (counts.groupBy("window_start")
            .agg(F.sum("errors").alias("errors"), F.sum("dropped_late").alias("dropped_late"))
            .filter(F.col("errors") > 0))


def _newly_finished(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Hours that the watermark has passed by the end of this batch and not before it."""
    newest = _read_state(spark, f"{state}/max", batch_id + 1).agg(F.max("event_time")).scalar()
    closes = F.col("window_start") + F.expr(f"INTERVAL {60 + DELAY_MINUTES} MINUTES")
    hours = _hour_totals(_read_state(spark, f"{state}/counts", batch_id + 1)).filter(closes <= newest)
    before = _read_state(spark, f"{state}/finished", batch_id)
    if before is not None:
        hours = hours.join(before.select("window_start"), "window_start", "left_anti")
    return hours.select("window_start", "errors")


def _process_batch(state: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _read_state(spark, f"{state}/seen", batch_id)
        maxes = _read_state(spark, f"{state}/max", batch_id)
        prior = maxes.agg(F.max("event_time")).scalar() if maxes is not None else None
        part = f"batch_id={batch_id:012d}"
        entries = error_entries(batch).persist()
        try:
            classified = classify_arrivals(entries, prior, seen)
            for name, rows in (("counts", hourly_counts(classified)),
                               ("seen", classified.select("log_file", "line_number")),
                               ("max", entries.agg(F.max("event_time").alias("event_time")))):
                rows.write.mode("overwrite").parquet(f"{state}/{name}/{part}")
        finally:
            entries.unpersist()
        _newly_finished(spark, state, batch_id).write.mode("overwrite").parquet(f"{state}/finished/{part}")
    return run


def read_error_counts(spark: SparkSession, state: str) -> DataFrame:
    """Counts of all hours so far, finished or not."""
    return _hour_totals(spark.read.parquet(f"{state}/counts"))


def read_finished_hours(spark: SparkSession, state: str) -> DataFrame:
    """Hours whose number of ``errors`` is final, each appended once."""
    return spark.read.parquet(f"{state}/finished").select("window_start", "errors")


def error_count_stream(spark: SparkSession, source: str, state: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the log files available now (in arrival order) and return counts."""
    schema = spark.read.parquet(watch_path(source)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(watch_path(source)).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_process_batch(state))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_error_counts(spark, state)


def streaming_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR entries per event-time hour from the application log read as a stream."""
    base = scratch_path(spark, "stream_error_counts")
    return error_count_stream(spark, table_path(data_dir, "app_log_lines"), f"{base}/state",
                              f"{base}/checkpoint")
