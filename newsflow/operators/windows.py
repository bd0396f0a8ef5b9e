"""Per-source message counts in tumbling windows of record time (batch form).

Windows are half-open ``[start, start + size)`` and aligned to the Unix
epoch. The streaming jobs in ``newsflow.streaming`` compute the same counts
incrementally; these batch forms answer the same questions over a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import messages as M


def message_sources(messages: DataFrame) -> DataFrame:
    """Record time and permissively decoded ``source`` of each record.

    ``messages`` may hold stored copies of a record (identical rows). The
    source is decoded first and copies are folded on the narrow
    (topic, partition, offset, timestamp, source) rows, so the shuffle of the
    deduplication carries a few dozen bytes per record, not its payload.
    """
    narrow = messages.select("topic", "partition", "offset", "timestamp",
                             M.string_source("value").alias("source"))
    return narrow.distinct().select("timestamp", "source")


def _flat(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("start"), F.col(f"{window_col}.end").alias("end")]


def window_counts(messages: DataFrame, size: str = "25 seconds") -> DataFrame:
    """Records per (window, source); a null source is its own group."""
    return (message_sources(messages)
            .groupBy(F.window("timestamp", size).alias("window"), "source")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*_flat(), "source", "count"))


def closed_window_counts(messages: DataFrame, size: str = "30 seconds", delay: str = "1 second") -> DataFrame:
    """Window counts of windows a watermark of ``delay`` has already closed.

    The watermark is the latest record time minus ``delay``; a window is
    closed when its end is at or before it. The latest time is a scalar
    subquery, computed once.
    """
    latest = messages.agg(F.max("timestamp")).scalar()
    watermark = latest - F.expr(f"INTERVAL {delay}")
    return window_counts(messages, size).where(F.col("end") <= watermark)


def approx_distinct_sources(messages: DataFrame, size: str = "25 seconds", lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null sources per window, with HLL sketches.

    Each task builds one mergeable sketch per window and only sketches are
    shuffled, however many records a window holds. Small counts are exact
    (the sketch keeps individual hashes until it fills). Stored copies of a
    record change no sketch, so they stay in.
    """
    return (messages.select("timestamp", M.string_source("value").alias("source"))
            .groupBy(F.window("timestamp", size).alias("window"))
            .agg(F.hll_sketch_agg("source", lg_k).alias("sketch"))
            .select(*_flat(), F.hll_sketch_estimate("sketch").cast("long").alias("sources_estimate")))
