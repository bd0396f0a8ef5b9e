"""Operators over article-topic records: replay, decode, validate, encode.

A record is one (topic, partition, offset). A topic dump may store the same
record twice; ``topic_records`` keeps one copy. Everything after that is
row-wise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import messages as M
from newsflow.functions import text as X
from newsflow.schemas import ARTICLE_FIELDS

DEFAULT_TOPIC = "world-news"
RECORD_KEY = ("topic", "partition", "offset")
DECODE_METRICS = "strict_decode"


def topic_records(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The records of one topic, one row per (topic, partition, offset).

    The topic filter reaches the parquet scan. A record stored twice is two
    identical rows, so copies are removed by a distinct over the whole row:
    a hash aggregation with no sort, whose map-side step folds copies before
    the shuffle, so even a record copied very often sends at most one row per
    map task. (Deduplicating on the key alone would need first() over binary
    columns, which Spark plans as a sort-based aggregation.)
    """
    recs = messages if topic is None else messages.where(F.col("topic") == topic)
    return recs.distinct()


def records_once(messages: DataFrame, topic: str | None = DEFAULT_TOPIC, most: int = 1_000_000) -> DataFrame:
    """The rows of ``topic_records``, without a shuffle of payloads while few records have copies.

    The keys alone tell which records are stored repeatedly. Only these are
    compared as whole rows; all others stay where they are. With over ``most``
    such records, all rows are compared.
    """
    recs = messages if topic is None else messages.where(F.col("topic") == topic)
    repeated = recs.groupBy(*RECORD_KEY).count().where("count > 1").select(*RECORD_KEY).checkpoint()
    if repeated.count() > most:
        return recs.distinct()
    keys = F.broadcast(repeated)
    single, copied = (recs.join(keys, [*RECORD_KEY], how).select(*recs.columns) for how in ("left_anti", "left_semi"))
    return single.union(copied.distinct())


def replay_text(records: DataFrame) -> DataFrame:
    """Records with their payload as text, as a streaming reader sees them."""
    return records.select("partition", "offset", "timestamp", "key",
                          M.value_text("value").alias("value_text"))


def with_reasons(records: DataFrame) -> DataFrame:
    """Records plus their parsed payload (``payload``) and strict-decode ``reason``."""
    parsed = (records.withColumn("payload", M.parse_payload("value"))
              .withColumn("keys", M.object_keys("payload")))
    return parsed.withColumn("reason", M.reject_reason("value", "payload", "keys")).drop("keys")


def decode_checked(records: DataFrame, fail_on_reject: bool = False,
                   keep: tuple[str, ...] = ("partition", "offset"),
                   metrics_name: str | None = None) -> DataFrame:
    """Strictly decode every record in one pass, accepted or not.

    Each row holds ``keep`` columns, the ``reason`` (``accepted`` or why it
    is rejected), the seven article fields for accepted records (keywords
    cleaned once, the rest unchanged; null otherwise) and, for rejected
    records, the payload text (``value_text``). With ``fail_on_reject`` the
    first rejected record met raises an error instead. The decoder's counts
    are observed as metrics named ``metrics_name`` (by default a unique
    ``strict_decode_<id>``, so several decodes can share one plan).
    """
    checked = with_reasons(records)
    ok = F.col("reason") == M.ACCEPTED
    if fail_on_reject:
        checked = checked.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("rejected message at partition "), F.col("partition").cast("string"),
            F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))))
    fields = [F.when(ok, X.clean_text(M.payload_field("payload", "keywords"))).alias("keywords")]
    fields += [F.when(ok, M.payload_field("payload", n)).alias(n) for n in ARTICLE_FIELDS if n != "keywords"]
    decoded = checked.select(*keep, "reason", *fields,
                             F.when(~ok, M.value_text("value")).alias("value_text"))
    # Decoder metrics (records, accepted, rejected) for query listeners and
    # streaming progress. The observation also keeps later filters on
    # ``reason`` above the decode, so each payload is parsed once instead of
    # once per reason test.
    return decoded.observe(
        metrics_name or f"{DECODE_METRICS}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == M.ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("reason") != M.ACCEPTED, 1)).alias("rejected"))


def decode_strict(records: DataFrame, fail_on_reject: bool = False,
                  keep: tuple[str, ...] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Strictly decode records into (accepted, rejected).

    Accepted rows hold ``keep`` columns, ``keywords`` cleaned once and the six
    other payload strings unchanged (JSON null stays null). Rejected rows hold
    ``keep`` columns, the ``reason`` and the payload text, for quarantine.
    With ``fail_on_reject`` the accepted side raises an error at the first
    rejected record it meets instead of skipping it.
    """
    checked = decode_checked(records, fail_on_reject, keep)
    ok = F.col("reason") == M.ACCEPTED
    accepted = checked.where(ok).select(*keep, *ARTICLE_FIELDS)
    rejected = checked.where(~ok).select(*keep, "reason", "value_text")
    return accepted, rejected


def decode_permissive(records: DataFrame,
                      keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode every record against the article schema, keeping each one.

    Missing, null or unreadable fields become null; a payload that is not a
    JSON object gives seven nulls. Nothing is cleaned.
    """
    return (records.select(*keep, M.permissive_fields("value").alias("data"))
            .select(*keep, *[F.col(f"data.{n}").alias(n) for n in ARTICLE_FIELDS]))


def decode_schemaless(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each payload as a VARIANT of whatever JSON it holds (null when invalid)."""
    return records.select(*keep, M.parse_payload("value").alias("payload"))


def reject_counts(messages: DataFrame) -> DataFrame:
    """How many records the strict decoder accepts, and why it rejects the rest.

    ``messages`` may hold stored copies of a record (identical rows): each
    row's reason is found first and copies are folded on the narrow
    (record key, reason) rows, so payloads are never shuffled.
    """
    narrow = with_reasons(messages).select(*RECORD_KEY, "reason").distinct()
    return narrow.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def encode_messages(normalized: DataFrame, keep: tuple[str, ...] = ("article_id",)) -> DataFrame:
    """The JSON message payload of each normalised article, nulls written."""
    return normalized.select(*keep, M.encode_article().alias("value"))
