"""CSV files in other text encodings, and jobs that read a message broker."""

import pytest
from pyspark.errors import AnalysisException

from newsflow.plans import ingest, storage
from newsflow.session import new_work_dir
from newsflow.sources import csv_store, tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_keeps_every_text(spark, folder):
    got = storage.encoded_export(spark, data_dir(folder))
    texts = csv_store.blank_nulls(tables.news_articles(spark, data_dir(folder)).select(*got.columns))
    assert sorted(map(str, got.collect())) == sorted(map(str, texts.collect()))


def test_missing_character_fails(spark):
    def write(text):
        path = new_work_dir(spark, "test")
        df = spark.createDataFrame([(1, text), (2, None)], "id int, t string")
        csv_store.write_csv(df, path, encoding="iso-8859-1")
        return {r.t for r in csv_store.read_csv(spark, path, df.schema, "iso-8859-1").collect()}

    assert write("Café, \"là\"\n") == {"Café, \"là\"\n", ""}
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING|unmappable"):
        write("新闻")


@pytest.mark.parametrize("job", [ingest.consumer_enrich_csv])
def test_jobs_use_the_broker(spark, job):
    # Without the connector installed, Spark names the missing source.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        job(spark, data_dir("sf0.001"), servers="localhost:9")
