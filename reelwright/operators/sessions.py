"""Sessionize timestamped events, and update sessions incrementally as more events arrive.

A span has a key, ``first_epoch``, ``last_epoch`` and ``row_count``. Sessions use the same schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, nvl


def aggregate_event_spans(
    events: DataFrame, key: str, epoch_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of ``gap_seconds``.

    Events in the same bucket always share a session. However many events a key has, the time range
    bounds its number of spans, and therefore the size of the window that merges them.
    """
    buckets = events.groupBy(key, floor(col(epoch_col) / gap_seconds).alias("slot"))
    return buckets.agg(
        F.min(epoch_col).alias("first_epoch"),
        F.max(epoch_col).alias("last_epoch"),
        count("*").alias("row_count"),
    ).drop("slot")


def merge_sessions(
    existing_sessions: DataFrame, new_spans: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Return the sessions created or updated by ``new_spans``, plus existing sessions flagged as ``absorbed``.

    An inactivity gap of more than ``gap_seconds`` separates sessions. An existing session is absorbed
    when it is merged into one that starts earlier.
    """
    ordered_window = Window.partitionBy(key).orderBy("first_epoch", "is_new")
    max_previous_end = F.max("last_epoch").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = nvl(col("first_epoch") - max_previous_end > gap_seconds, lit(True))
    session_start = F.max(expr("if(opens, first_epoch, NULL)")).over(ordered_window)
    session_window = Window.partitionBy(key, "session_start")
    return (
        existing_sessions.withColumn("is_new", lit(False))
        .unionByName(new_spans.withColumn("is_new", lit(True)))
        .withColumn("opens", starts_session)
        .withColumn("session_start", session_start)
        .withColumns(
            {
                "last_epoch": F.max("last_epoch").over(session_window),
                "row_count": F.sum("row_count").over(session_window),
                "changed": F.max("is_new").over(session_window),
                "absorbed": expr("NOT is_new AND first_epoch > session_start"),
            }
        )
        .filter("absorbed OR (opens AND changed)")
        .select(key, "first_epoch", "last_epoch", "row_count", "absorbed")
    )
