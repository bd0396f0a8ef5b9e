"""Runs that follow each other: publishing, appending, counting and tailing."""

from pyspark.sql import functions as F

from newsflow.functions import messages as M
from newsflow.functions.dates import parse_published_at
from newsflow.operators import messages as MO
from newsflow.plans import ingest
from newsflow.session import new_work_dir
from newsflow.sources.topic import TopicWriter, first_start, read_topic
from tests.conftest import data_dir

# Made-up article payload.
ARTICLE = ('{"keywords":"k","title":"t","source":"s","author":null,"description":"d",'
           '"date_published":null,"content":"%s"}')


def test_published_messages_have_offsets_of_their_own(spark):
    path = new_work_dir(spark, "test_topic")
    for text in ("one", "two", "three"):
        TopicWriter("news", path=path).publish(spark.createDataFrame([(text,)], "value string"))
    rows = read_topic(spark, "news", path=path).collect()
    assert len({(r.partition, r.offset) for r in rows}) == 3


def test_appended_runs_store_each_record_once(spark):
    out = new_work_dir(spark, "test_append")
    for offset in (0, 1):
        row = spark.createDataFrame([(0, offset, bytearray((ARTICLE % f"text {offset}").encode()))],
                                    "partition int, offset long, value binary")
        row = row.select("*", F.lit("news").alias("topic"), F.current_timestamp().alias("timestamp"))
        got = ingest.consume_to_csv(spark, row, out, "append").collect()
        assert [r.offset for r in got] == [offset]
    assert spark.read.option("header", True).csv(f"{out}/csv").count() == 2


def test_only_whole_json_values_are_read(spark):
    good = ARTICLE % "c"
    values = [good, good + " xyz", good + "," + good, good + " \n", "5", '{"source":5}', '{"source":"5"}', "", None]
    rows = spark.createDataFrame([(i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)],
                                 "i int, value binary")
    got = rows.select("i", M.parse_payload("value").isNotNull().alias("whole"), M.string_source("value").alias("source"),
                      M.permissive_fields("value")["title"].alias("title")).orderBy("i").collect()
    assert [r.whole for r in got] == [True, False, False, True, True, True, True, False, False]
    assert [r.source for r in got] == ["s", None, None, "s", None, None, "5", None, None]
    assert [r.title for r in got] == ["t", None, None, "t", None, None, None, None, None]
    schemaless = MO.decode_schemaless(rows, keep=("i",)).where("payload is null").collect()
    assert sorted(r.i for r in schemaless) == [1, 2, 7, 8]


def test_first_start_stays(spark):
    marker = new_work_dir(spark, "test_marker")
    assert first_start(spark, marker) == first_start(spark, marker)


def test_time_before_a_newline_does_not_parse(spark):
    rows = spark.createDataFrame([("2026-05-06T00:00:00Z\n",), ("2026-05-06T00:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_published_at("t")).collect()] == [True, False]


def test_files_that_arrive_while_the_topic_is_consumed_are_consumed_next(spark, monkeypatch):
    source, folder = data_dir("sf0.001"), new_work_dir(spark, "test_arrivals")
    messages = spark.read.parquet(f"{source}/news_messages.parquet").where("topic = 'world-news'").distinct()
    path = f"{folder}/news_messages.parquet"
    messages.where("offset % 2 = 0").write.parquet(path)
    consume = ingest.consume_to_csv

    def consume_and_receive(spark, records, *args):
        done = consume(spark, records, *args)
        messages.where("offset % 2 = 1").write.mode("append").parquet(path)
        return done

    monkeypatch.setattr(ingest, "consume_to_csv", consume_and_receive)
    first = ingest.news_table(spark, folder).count()
    monkeypatch.undo()
    assert 0 < first < ingest.news_table(spark, folder).count()


def test_the_news_table_and_its_source_files_are_compressed(spark):
    out = new_work_dir(spark, "test_compressed")
    name = ingest.build_news_table(spark, data_dir("sf0.001"), out_dir=out)
    for folder in ("csv", "table"):
        files = spark.read.format("binaryFile").load(f"{out}/{folder}/part-*").select("path").collect()
        assert files and all(f.path.endswith(".csv.gz") for f in files)
    assert spark.table(name).count() == spark.read.parquet(f"{out}/stage/status=accepted").count() > 0
