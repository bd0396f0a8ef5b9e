"""Message jobs over the stored dump of the article topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions import duck_sql as Q
from newsflow.operators import messages as MO
from newsflow.plans.ingest import topic_dump


def _records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return MO.topic_records(topic_dump(spark, data_dir, topic), topic)


def topic_replay(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """The topic's records from the earliest one, payloads as text."""
    return MO.replay_text(_records(spark, data_dir, topic))


def decode_strict(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """Topic records that are well-formed article messages, decoded (keywords cleaned once)."""
    accepted, _ = MO.decode_strict(_records(spark, data_dir, topic))
    return accepted


def decode_permissive(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """Every topic record decoded against the article schema; bad fields become null."""
    return MO.decode_permissive(_records(spark, data_dir, topic))


def decode_schemaless(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """Every topic record's payload as a VARIANT of whatever JSON it holds."""
    return MO.decode_schemaless(_records(spark, data_dir, topic))


def message_reject_counts(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """Topic records accepted by the strict decoder, and the rejected ones by reason."""
    return MO.reject_counts(topic_dump(spark, data_dir, topic))


# --- the same results in DuckDB SQL over the news tables -------------------

_RECS = f"recs AS ({Q.records()})"

TOPIC_REPLAY_SQL = f'WITH {_RECS} SELECT "partition", "offset", "timestamp", key, txt AS value_text FROM recs'

DECODE_STRICT_SQL = f"""WITH {Q.consumer_rows()}
SELECT "partition", "offset", kw_once AS keywords, title, source, author, description, date_published, content
FROM accepted"""

DECODE_PERMISSIVE_SQL = f"""WITH {_RECS}
SELECT "partition", "offset", "timestamp", {", ".join(f"{Q.permissive('txt', c)} AS {c}" for c in Q.FIELDS)}
FROM recs"""

MESSAGE_REJECT_COUNTS_SQL = f"""WITH {_RECS}, r AS (SELECT {Q.reason('txt')} AS reason FROM recs)
SELECT reason, count(*) AS records FROM r GROUP BY reason"""
