"""Strict and permissive decoding of made-up messages, and the JSON encoder."""

import json

import pytest
from pyspark.sql import functions as F

from newsflow.operators import messages as MO
from newsflow.schemas import ARTICLE_FIELDS

BASE = {k: f"{k} value" for k in ARTICLE_FIELDS}
BASE["source"] = "a"


def payload(change):
    d = dict(BASE)
    if change == "author null":
        d["author"] = None
    elif change == "author missing":
        del d["author"]
    elif change == "extra url":
        d["url"] = "http://x"
    elif change == "keywords null":
        d["keywords"] = None
    elif change == "keywords number":
        d["keywords"] = 5
    return json.dumps(d)


# change -> (strict outcome, permissive source)
CASES = {
    "none": ("accepted", "a"),
    "author null": ("accepted", "a"),
    "author missing": ("wrong_keys", "a"),
    "extra url": ("wrong_keys", "a"),
    "keywords null": ("bad_keywords", "a"),
    "keywords number": ("bad_keywords", "a"),
    "oops": ("not_json", None),
    "[1]": ("not_object", None),
    "null": ("not_object", None),
    "empty": ("null_value", None),
    "missing value": ("null_value", None),
    "truncated": ("not_json", None),
}


def records(spark):
    rows = []
    for i, change in enumerate(CASES):
        if change in ("oops", "[1]", "null"):
            v = change.encode()
        elif change == "empty":
            v = b""
        elif change == "missing value":
            v = None
        elif change == "truncated":
            v = payload("none")[:40].encode()
        else:
            v = payload(change).encode()
        rows.append((None, v, "world-news", 0, i, None, 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    return df, {i: c for i, c in enumerate(CASES)}


def test_strict_and_permissive(spark):
    df, change_of = records(spark)
    accepted, rejected = MO.decode_strict(df)
    acc = {r.offset for r in accepted.collect()}
    rej = {r.offset: r.reason for r in rejected.collect()}
    perm = {r.offset: r.source for r in MO.decode_permissive(df).collect()}
    for off, change in change_of.items():
        outcome, source = CASES[change]
        if outcome == "accepted":
            assert off in acc and off not in rej, change
        else:
            assert rej.get(off) == outcome and off not in acc, change
        assert perm[off] == source, change
    counts = {r.reason: r.records for r in MO.reject_counts(df).collect()}
    assert counts["accepted"] == len(acc)


def test_fail_on_reject_raises(spark):
    df, _ = records(spark)
    accepted, _ = MO.decode_strict(df, fail_on_reject=True)
    with pytest.raises(Exception, match="rejected message"):
        accepted.collect()


def test_strict_decoder_accepts_what_the_encoder_writes(spark):
    rows = [("k w", "t", None, "Ann, Bo", "", None, "Ünïcode \"quoted\"\nline")]
    df = spark.createDataFrame(rows, ", ".join(f"{k} string" for k in ARTICLE_FIELDS))
    enc = MO.encode_messages(df, keep=()).select(F.encode("value", "UTF-8").alias("value"),
                                                   F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    value = json.loads(enc.first().value.decode())
    assert set(value) == set(ARTICLE_FIELDS) and value["source"] is None
    accepted, rejected = MO.decode_strict(enc)
    assert rejected.count() == 0
    got = accepted.first()
    assert tuple(got[k] for k in ARTICLE_FIELDS) == rows[0]


def test_consumer_quarantine_holds_rejects_with_reasons(spark):
    import os
    import tempfile

    from newsflow.plans import ingest
    df, change_of = records(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "consumer")
    accepted = ingest.consume_to_csv(spark, df, out)
    rejected = {r.offset: r.reason for r in ingest.read_quarantine(spark, out).collect()}
    for off, change in change_of.items():
        outcome, _ = CASES[change]
        if outcome == "accepted":
            assert off not in rejected
        else:
            assert rejected[off] == outcome
    assert accepted.count() == sum(1 for c in change_of.values() if CASES[c][0] == "accepted")


def test_two_decodes_in_one_plan(spark):
    df, _ = records(spark)
    a1, _ = MO.decode_strict(df)
    a2, _ = MO.decode_strict(df.withColumn("offset", F.col("offset") + 100))
    assert a1.unionByName(a2).count() == 2 * a1.count()


def test_a_key_given_twice_counts_once_in_any_session(spark):
    setting = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.unset(setting)
    # Made-up payload whose title comes twice.
    text = payload("none")[:-1] + ', "title": "last"}'
    row = spark.createDataFrame([(0, 0, bytearray(text.encode()))], "partition int, offset long, value binary").select(
        "*", F.lit("world-news").alias("topic"), F.current_timestamp().alias("timestamp"))
    assert MO.decode_strict(row)[0].first().title == "last"
    assert MO.decode_permissive(row).first().title == "last"
    assert MO.reject_counts(row).first().reason == "accepted"
    spark.conf.set(setting, "true")


def test_payloads_of_single_records_are_not_shuffled(spark):
    # Made-up records: one stored three times, one under another topic.
    rows = [(b"%d" % k, "world-news", k % 2, k) for k in range(6)] + [(b"3", "world-news", 1, 3)] * 2 + [(b"0", "other", 0, 0)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    want = sorted(map(tuple, MO.topic_records(messages).collect()))
    once = MO.records_once(messages)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, MO.records_once(messages, most=0).collect())) == want
    assert len(want) == 6
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().children().head().toString()
