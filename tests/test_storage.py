"""CSV quoting, save modes and the news catalog table."""

import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from newsflow.schemas import ENRICHED
from newsflow.sources import catalog, csv_store
from tests.conftest import data_dir

# Made-up enriched rows with a comma, quotes, CR LF and spaces inside fields.
ROWS = [
    (" a ", "Ann \"A\", Bo", "", None, "d", "2024-01-01T00:00:00Z", "line one\r\nline, two", "x", 2, 1),
    ("ai", "t", "s", "Ann, Bo", "d", "2024-01-01T00:00:00Z", "x x ai", "x", 2, 1),
    ("ai", "t", "s", None, "d", "2024-01-01T00:00:00Z", None, None, 0, 0),
]


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_csv_roundtrip_keeps_fields(spark):
    path = fresh("csv")
    df = spark.createDataFrame(ROWS, ENRICHED)
    csv_store.write_enriched_csv(df.repartition(2), path)
    back = sorted(tuple(r) for r in csv_store.read_enriched_csv(spark, path).collect())
    want = sorted(tuple("" if v is None and i < 8 else v for i, v in enumerate(r)) for r in ROWS)
    assert back == want


def test_csv_line_format(spark):
    path = fresh("csv")
    df = spark.createDataFrame([(" a ", "Ann \"A\", Bo", "", None, 1)], "a string, b string, c string, d string, e int")
    csv_store.write_csv(df.coalesce(1), path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    lines = open(os.path.join(path, part), encoding="utf-8").read().splitlines()
    assert lines == ["a,b,c,d,e", ' a ,"Ann ""A"", Bo",,,1']


def test_save_modes(spark):
    path = fresh("out")
    a = spark.createDataFrame([(1, "en")], "article_id long, language string")
    b = spark.createDataFrame([(2, "de")], "article_id long, language string")
    csv_store.write_csv(a, path, "create")
    with pytest.raises(AnalysisException):
        csv_store.write_csv(b, path, "create")
    csv_store.write_csv(b, path, "overwrite")
    csv_store.write_csv(a, path, "append")
    back = spark.read.schema("article_id long, language string").options(**csv_store.CSV_OPTIONS).csv(path)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "en"), (2, "de")]
    with pytest.raises(ValueError):
        csv_store.save_mode("upsert")


def test_news_table_create_load_and_drop(spark):
    table_dir, incoming = fresh("table"), fresh("incoming")
    df = spark.createDataFrame(ROWS, ENRICHED)
    csv_store.write_enriched_csv(df, table_dir)
    csv_store.write_enriched_csv(df.limit(1), incoming)
    name = catalog.ensure_news_table(spark, table_dir, db="news_test_db", table="news")
    assert catalog.ensure_news_table(spark, table_dir, db="news_test_db", table="news") == name
    assert catalog.read_news_table(spark, name).count() == 3
    catalog.load_into_table(spark, incoming, name)
    assert catalog.read_news_table(spark, name).count() == 4
    assert any(f.endswith(".csv") for f in os.listdir(incoming))
    spark.sql(f"DROP TABLE {name}")
    assert any(f.endswith(".csv") for f in os.listdir(table_dir))


def test_external_table_job_runs_again(spark):
    from newsflow.plans import storage
    first = sorted(tuple(r) for r in storage.external_table(spark, data_dir("sf0.001")).collect())
    second = sorted(tuple(r) for r in storage.external_table(spark, data_dir("sf0.001")).collect())
    assert first == second and len(first) > 0


def test_the_table_is_called_news_unless_that_name_is_taken(spark):
    from newsflow.plans import storage
    rows = storage.external_table(spark, data_dir("sf0.001")).count()
    assert spark.table("news_db.news").count() == rows > 0
    own = fresh("own")
    csv_store.write_enriched_csv(spark.createDataFrame(ROWS, ENRICHED), own)
    catalog.ensure_news_table(spark, own, move=True)
    assert storage.external_table(spark, data_dir("sf0.001")).count() == rows
    assert spark.table("news_db.news").count() == len(ROWS)
    spark.sql("DROP TABLE news_db.news")
