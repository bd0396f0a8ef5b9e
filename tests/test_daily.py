"""Day by day ingest against the messages of the same pages."""

import datetime
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from newsflow.plans import daily, ingest
from newsflow.session import new_work_dir
from newsflow.sources import tables
from tests.conftest import data_dir


def want(spark, folder):
    """Day, title, content and most frequent word's count of every published article."""
    days = {r["response_id"]: r["fetched_at"].date() for r in pq.read_table(f"{folder}/search_responses.parquet").to_pylist()}
    rows = Counter()
    for r in ingest.producer_messages(spark, folder).collect():
        article = json.loads(r.value)
        most = max(Counter(article["content"].split()).values(), default=0)
        rows[days[r.response_id], article["keywords"], article["title"], article["author"] or "", article["content"], most] += 1
    return rows


def table_rows(table):
    return Counter((r.day, r.keywords, r.title, r.author, r.content, r.most_common_count) for r in table.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_day_is_stored_once(spark, folder):
    path, out = data_dir(folder), new_work_dir(spark, "test_daily")
    expected = want(spark, path)
    assert table_rows(daily.daily_ingest(spark, path, out_dir=out)) == expected
    if folder == "odd":
        return
    assert table_rows(daily.daily_ingest(spark, path, out_dir=out)) == expected
    responses, requests = tables.search_responses(spark, path), tables.search_requests(spark, path)
    assert not daily.run_day(spark, responses, requests, min(day for day, *_ in expected), out)
    # A day without pages is done after one run as well.
    quiet = datetime.date(2030, 1, 1)
    assert [daily.run_day(spark, responses, requests, quiet, out) for _ in range(2)] == [True, False]
    assert table_rows(daily.daily_ingest(spark, path, out_dir=out)) == expected
