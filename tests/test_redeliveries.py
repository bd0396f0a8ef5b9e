"""Delays of repeated deliveries against plain Python, however the stream is cut."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsflow.plans.deliveries import redelivery_delays
from newsflow.session import new_work_dir
from tests.conftest import data_dir


def plain_delays(folder):
    first, dumped, found = {}, set(), {}
    for r in pq.read_table(f"{folder}/news_messages.parquet").to_pylist():
        first[r["topic"], r["partition"], r["offset"]] = (r["timestamp"], r["value"])
    later = pq.read_table(f"{folder}/news_redeliveries.parquet").to_pylist()
    for r in sorted(later, key=lambda r: r["delivered_at"]):
        key, at = (r["topic"], r["partition"], r["offset"]), r["delivered_at"]
        if key not in first:
            first[key] = (at, r["value"])
            dumped.add((*key, at))
        elif (*key, at) not in dumped:
            since, value = first[key]
            found[*key, at.timestamp()] = (since.timestamp(), round((at - since).total_seconds(), 6), r["value"] == value)
    return found


def as_dict(rows):
    got = {(r.topic, r.partition, r.offset, r.delivered_at.timestamp()):
           (r.first_at.timestamp(), round(r.delay_seconds, 6), r.same_value) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_as_plain_delays(spark, folder):
    want = plain_delays(data_dir(folder))
    assert want and as_dict(redelivery_delays(spark, data_dir(folder)).collect()) == want


def test_cuts_stops_and_copies_change_nothing(spark):
    source, folder, out = data_dir("sf0.01"), new_work_dir(spark, "test_delays"), new_work_dir(spark, "test_delays_out")
    spark.read.parquet(f"{source}/news_messages.parquet").write.parquet(f"{folder}/news_messages.parquet")
    later = spark.read.parquet(f"{source}/news_redeliveries.parquet")
    cuts = later.selectExpr("percentile(unix_micros(delivered_at), array(0.3, 0.6))").first()[0]
    at = F.unix_micros("delivered_at")
    # Deliveries at a cut arrive with both parts.
    for part in (at <= cuts[0], at.between(*cuts), at >= cuts[1]):
        later.where(part).write.mode("append").parquet(f"{folder}/news_redeliveries.parquet")
        got = redelivery_delays(spark, folder, out_dir=out).collect()
    assert as_dict(got) == plain_delays(source)
