"""Application log jobs: level selection, parsing into entries, error reports and delivery lag.

Lines look like ``[LEVEL] yyyy-MM-dd HH:mm:ss.SSS [thread] Logger - message`` with the
level padded to five characters. Stack-trace lines follow some ERROR entries without a
level. Rows arrive in collector order: some late, some re-sent later with the same file
and line number, a few repeated exactly. One host's file may hold a large share of all
lines, so ordered work inside a file goes through ``quarry.operators.sequences``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import is_blank
from quarry.operators.filters import filter_contains
from quarry.operators.rows import sort_by_value, union_all
from quarry.operators.sequences import carry_forward
from quarry.session import cut_lineage, scratch_path
from quarry.sources.files import read_table, read_text
from quarry.sources.sinks import foreach_rows, write_text

# Markers selected by the log selection job, as literal text.
DEBUG_MARKER = "[DEBUG]"
ERROR_MARKER = "[ERROR]"

# Entry line: bracketed five-character level, millisecond time, bracketed thread, logger,
# " - " and the message.
ENTRY_PATTERN = r"^\[(.{5})\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] (.*?) - (.*)$"
LEVEL_PATTERN = r"^\[(.{5})\]"
# Lines of one file are ordered in chunks of this many line numbers (see sequences).
LINE_CHUNK = 65536


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def _event_time(text: Column) -> Column:
    """The entry time as written, with no zone; NULL when it is not a real time.

    A direct cast to ``timestamp_ntz`` never passes through the session time zone, so a
    wall-clock time inside a daylight-saving gap of that zone is kept as written.
    """
    return text.try_cast("timestamp_ntz")


def entry_fields(value: Column | None = None) -> dict[str, Column]:
    """Fields of an entry line, cut with string functions after one pattern match.

    ``is_entry`` is the single regular-expression test (plus a real time); the level,
    time, thread, logger and message are then fixed-position substrings and splits at
    the first ``]`` and the first `` - `` (only meaningful where ``is_entry`` holds).
    """
    v = F.col("value") if value is None else value
    time_text = F.substring(v, 9, 23)
    rest = F.substring(v, 34, 1 << 30)  # after "[LEVEL] yyyy-MM-dd HH:mm:ss.SSS ["
    thread = F.substring_index(rest, "]", 1)
    after_thread = F.substring(rest, F.length(thread) + 3, 1 << 30)
    logger = F.substring_index(after_thread, " - ", 1)
    message = F.substring(after_thread, F.length(logger) + 4, 1 << 30)
    event_time = _event_time(time_text)
    return {
        "is_entry": v.rlike(ENTRY_PATTERN) & event_time.isNotNull(),
        "level": F.rtrim(F.substring(v, 2, 5)),
        "event_time": event_time,
        "thread": thread,
        "logger": logger,
        "message": message,
    }


def log_level_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """DEBUG lines followed by ERROR lines as one bag; a line with both appears twice."""
    log = load_log(spark, data_dir)
    debug = filter_contains(log, "value", DEBUG_MARKER).select(F.lit("DEBUG").alias("source"), "*")
    error = filter_contains(log, "value", ERROR_MARKER).select(F.lit("ERROR").alias("source"), "*")
    return union_all(debug, error).select("source", "log_file", "line_number", "received_at", "value")


def log_lines_containing(spark: SparkSession, data_dir: str, needle: str = "Exception") -> DataFrame:
    """Log rows containing ``needle`` as literal, case-sensitive text."""
    return filter_contains(load_log(spark, data_dir), "value", needle).select(
        "log_file", "line_number", "received_at", "value")


def first_arrivals(log: DataFrame) -> DataFrame:
    """One row per (log_file, line_number): its value, earliest received_at and re-sends."""
    return log.groupBy("log_file", "line_number").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("value", "received_at").alias("value"),
        (F.count(F.lit(1)) - 1).alias("resent"))


def deduplicated_log_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The log without re-sent and repeated lines, written as a table and returned."""
    path = target or scratch_path(spark, "log_lines")
    first_arrivals(load_log(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("log_file", "line_number", "received_at", "value", "resent")


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level, each (log_file, line_number) counted once."""
    log = load_log(spark, data_dir).filter(F.col("value").rlike(LEVEL_PATTERN))
    level = F.rtrim(F.regexp_extract("value", LEVEL_PATTERN, 1))
    # Copies of a line share its text, so distinct (file, line, level) keys are the entries;
    # both steps are hash aggregates with partial phases (no sort of the log).
    keyed = log.select("log_file", "line_number", level.alias("level")).distinct()
    return keyed.groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Deduplicated lines with entry fields parsed and ``owner``: the line number of the
    entry each line belongs to (itself for entries, the nearest earlier entry for other
    non-blank lines, NULL for blank lines and lines before a file's first entry)."""
    fields = entry_fields()
    parsed = lines.select(
        "log_file", "line_number", "received_at", "value",
        fields["is_entry"].alias("is_entry"),
        is_blank("value").alias("is_blank"),
        *[fields[name].alias(name) for name in ("level", "event_time", "thread", "logger", "message")])
    parsed = parsed.withColumn("_entry_line", F.when(F.col("is_entry"), F.col("line_number")))
    owned = carry_forward(parsed, ["log_file"], "line_number", "_entry_line", "owner",
                          F.floor(F.col("line_number") / LINE_CHUNK))
    return owned.withColumn("owner", F.when(F.col("is_blank"), F.lit(None)).otherwise(F.col("owner"))) \
        .drop("_entry_line")


def entries_of(lines: DataFrame) -> DataFrame:
    """One row per entry of classified lines, with its attached lines counted and joined."""
    extra = (lines.filter(~F.col("is_entry") & F.col("owner").isNotNull())
             .groupBy("log_file", F.col("owner").alias("line_number"))
             .agg(F.count(F.lit(1)).cast("int").alias("extra_lines"),
                  F.array_sort(F.collect_list(F.struct("line_number", "value"))).alias("_parts")))
    entries = lines.filter(F.col("is_entry")).select(
        "log_file", "line_number", "level", "event_time", "thread", "logger", "message", "received_at")
    return (entries.join(extra, ["log_file", "line_number"], "left")
            .select("log_file", "line_number", "level", "event_time", "thread", "logger", "message",
                    F.coalesce("extra_lines", F.lit(0)).alias("extra_lines"),
                    F.when(F.col("_parts").isNotNull(),
                           F.array_join(F.transform("_parts", lambda p: p["value"]), "\n")).alias("detail"),
                    "received_at"))


def orphans_of(lines: DataFrame) -> DataFrame:
    """Classified lines that are neither entries nor blank and come before a file's first entry."""
    return lines.filter(~F.col("is_entry") & ~F.col("is_blank") & F.col("owner").isNull()).select(
        "log_file", "line_number", "value")


def log_entries(log: DataFrame) -> DataFrame:
    """One row per entry with its attached continuation lines counted and joined."""
    return entries_of(classify_log_lines(first_arrivals(log)))


def orphan_log_lines(log: DataFrame) -> DataFrame:
    """Non-blank, non-entry lines that come before the first entry of their file."""
    return orphans_of(classify_log_lines(first_arrivals(log)))


ENTRY_COLUMNS = ["log_file", "line_number", "level", "event_time", "thread", "logger", "message",
                 "extra_lines", "detail"]


def parsed_log_entries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed log entries with attached stack-trace lines; orphan lines are quarantined.

    Writes ``entries`` and ``quarantine`` under ``target`` (a new folder under the shared
    checkpoint folder by default) and returns the entries read back.
    """
    path = target or scratch_path(spark, "log_entries")
    # Both outputs come from the same classified lines; materialising them once in the
    # shared checkpoint folder avoids deduplicating and ordering the log twice.
    lines = cut_lineage(classify_log_lines(first_arrivals(load_log(spark, data_dir))))
    entries_of(lines).select(*ENTRY_COLUMNS).write.mode("errorifexists").parquet(f"{path}/entries")
    orphans_of(lines).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/entries")


def error_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR entries, all entries and their share per log file and minute of event time."""
    entries = log_entries(load_log(spark, data_dir))
    return entries.groupBy("log_file", F.date_trunc("minute", "event_time").alias("window_start")).agg(
        F.count(F.when(F.col("level") == "ERROR", True)).alias("errors"),
        F.count(F.lit(1)).alias("entries")).withColumn(
        "error_share", F.col("errors") / F.col("entries"))


def error_bursts(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Bursts of ERROR entries per log file, split where errors are more than ``gap_minutes`` apart.

    Errors within one span of that length always belong together, so they are first reduced to
    one row per file and span, inside each task. Only these rows are put in order per file; how
    many there are depends on the time covered, not on the number of errors.
    """
    fields = entry_fields()
    errors = (first_arrivals(load_log(spark, data_dir))
              .filter(fields["is_entry"] & (fields["level"] == "ERROR"))
              .select("log_file", "line_number", fields["event_time"].alias("event_time")))
    spans = errors.groupBy("log_file", F.window("event_time", f"{gap_minutes} minutes").alias("_span")).agg(
        F.min("event_time").alias("burst_start"),
        F.max("event_time").alias("burst_end"),
        F.count(F.lit(1)).alias("errors"),
        F.min(F.struct("event_time", "line_number"))["line_number"].alias("first_line"))
    in_order = Window.partitionBy("log_file").orderBy("burst_start")
    limit = F.lag("burst_end").over(in_order) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    opens = F.coalesce(F.col("burst_start") > limit, F.lit(True)).cast("int")
    numbered = spans.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(in_order))
    return numbered.groupBy("log_file", "_burst").agg(
        F.min_by("first_line", "burst_start").alias("first_line"),
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("errors").alias("errors")).select(
        "log_file", "burst_start", "burst_end", "errors", "first_line")


def top_error_loggers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` loggers with most ERROR entries, and how many of those carry a trace."""
    errors = log_entries(load_log(spark, data_dir)).filter(F.col("level") == "ERROR")
    counts = errors.groupBy("logger").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count(F.when(F.col("extra_lines") > 0, True)).alias("with_trace"))
    return sort_by_value(counts, "errors", "logger", k=k, rank="rank")


CAUSE = "Caused by: "


def root_causes(lines: DataFrame) -> DataFrame:
    """The ERROR entries of classified lines, each with its root cause, ``exception``.

    That is the name before the colon in the last attached line that starts with "Caused by: ", or
    else in the first attached line. Both are kept as the extreme line number of the entry with
    its name, so no trace is ever put together, however long it is.
    """
    text = F.when(F.col("value").startswith(CAUSE), F.substr("value", F.lit(len(CAUSE) + 1))) \
        .otherwise(F.col("value"))
    named = F.struct("line_number", F.btrim(F.substring_index(text, ":", 1), F.lit(" \t")).alias("name"))
    causes = (lines.filter(~F.col("is_entry") & F.col("owner").isNotNull())
              .groupBy("log_file", F.col("owner").alias("line_number"))
              .agg(F.max(F.when(F.col("value").startswith(CAUSE), named)).alias("_last_cause"),
                   F.min(named).alias("_first_line")))
    errors = lines.filter(F.col("is_entry") & (F.col("level") == "ERROR")).select(
        "log_file", "line_number", "event_time")
    return errors.join(causes, ["log_file", "line_number"], "left").select(
        "log_file", "line_number", "event_time",
        F.coalesce("_last_cause", "_first_line")["name"].alias("exception"))


def error_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root causes of logged errors: entries, log files, and when they were first and last seen.
    Entries without attached lines are counted under NULL."""
    lines = cut_lineage(classify_log_lines(first_arrivals(load_log(spark, data_dir))))
    # One row per cause and file first, so that a frequent cause is counted in many tasks.
    per_file = root_causes(lines).groupBy("exception", "log_file").agg(
        F.count(F.lit(1)).alias("errors"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return per_file.groupBy("exception").agg(
        F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("log_files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def entry_lags(log: DataFrame) -> DataFrame:
    """Per entry line (level and parsable time): earliest arrival and lag in seconds."""
    fields = entry_fields()
    entries = log.select("log_file", "line_number", "received_at", fields["event_time"].alias("event_time"),
                         fields["is_entry"].alias("_entry")).filter(F.col("_entry"))
    first = entries.groupBy("log_file", "line_number").agg(
        F.min("received_at").alias("received_at"), F.min("event_time").alias("event_time"))
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / F.lit(1e6)
    return first.withColumn("lag_seconds", lag.cast("double"))


def late_log_lines(spark: SparkSession, data_dir: str, limit_seconds: float = 600.0) -> DataFrame:
    """Entries that reached the collector more than ``limit_seconds`` after their event time."""
    return entry_lags(load_log(spark, data_dir)).filter(F.col("lag_seconds") > limit_seconds).select(
        "log_file", "line_number", "event_time", "received_at", "lag_seconds")


def approx_log_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of delivery lag per log file, with exact entry counts.

    ``percentile_approx`` keeps a mergeable quantile summary per file whose rank error
    is at most 1/``accuracy`` (0.01% by default).
    """
    lags = entry_lags(load_log(spark, data_dir))
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("log_file").agg(F.count(F.lit(1)).alias("entries"), q.alias("_q")).select(
        "log_file", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def log_union_to_text(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the selected DEBUG and ERROR lines to a new text folder and read them back.

    The write fails if the folder exists.
    """
    path = target or scratch_path(spark, "log_union")
    write_text(log_level_union(spark, data_dir), path)
    return read_text(spark, path)


def format_alert(row: dict) -> str:
    """Default alert callback: the alert text a receiver gets for one ERROR line."""
    return f"ALERT {row['log_file']}:{row['line_number']} {row['value']}"


def error_alert_delivery(spark: SparkSession, data_dir: str,
                         callback: Callable[[dict], object] = format_alert) -> DataFrame:
    """Hand every ERROR line to ``callback`` on the executors, then report the selection.

    Delivery is at least once (a retried task calls the callback again); the returned
    counts come from the data, not from the callbacks.
    """
    selected = filter_contains(load_log(spark, data_dir), "value", ERROR_MARKER).select(
        "log_file", "line_number", "received_at", "value")
    foreach_rows(selected, callback)
    return selected.agg(F.count(F.lit(1)).alias("selected"),
                        F.count_distinct("log_file", "line_number").alias("distinct_lines"))


# Variable parts of a message, masked in order: quoted JSON payloads, UUIDs, IPv4
# addresses, hexadecimal numbers, then any remaining number.
TEMPLATE_MASKS = (
    (r"\{.*\}", "<JSON>"),
    (r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<UUID>"),
    (r"\b\d{1,3}(\.\d{1,3}){3}\b", "<IP>"),
    (r"\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r"-?\d+(\.\d+)?", "<NUM>"),
)


def message_template(message: Column) -> Column:
    """The message with variable parts masked, so messages of one kind share a template."""
    out = message
    for pattern, token in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return out


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries grouped by level and message template, with counts, files and an example."""
    entries = log_entries(load_log(spark, data_dir))
    return entries.groupBy("level", message_template(F.col("message")).alias("template")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("log_file").alias("log_files"),
        F.min("message").alias("example"))
