"""Stages of the corpus pipeline on small tables."""

import random
import tempfile

import pandas as pd

import corpus_pipeline
from newsflow.llm import tables


def test_network_stage_learns_from_texts_that_are_gone(spark):
    # Made-up good and bad texts; most labels belong to texts that the table doesn't hold.
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("etaoin", k=5)) + ("%%" if i % 2 else "") for _ in range(60)) for i in range(400)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.range(40_000).selectExpr("id as doc_id", "int(1 - id % 2) as quality").write.parquet(f"{folder}/labels.parquet")
    left = docs.where("doc_id % 2 = 0 or doc_id > 380")
    kept = {r.doc_id for r in corpus_pipeline.keep_by_network(spark, left, folder).collect()}
    assert kept == set(range(0, 400, 2))


def test_long_texts_reach_python_in_small_batches(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 2000) as text").write.parquet(f"{folder}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    held = [r["size"] for r in tables.read(spark, folder, "documents").mapInPandas(sizes, "size long").collect()]
    assert sum(held) == 3000 * 10_000 and max(held) < 2 * tables.BATCH_BYTES
