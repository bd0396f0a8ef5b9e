"""Prepare a document corpus for training: filter, deduplicate, protect and pack.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables. ``run`` writes every stage's result in the shared folder
and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import jaccard, jobs, quality_rules, surrogates
from newsflow.llm.tables import read, written


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base checks or the learned quality rules reject."""
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, read(spark, data_dir, "labels")))
    return quality_rules.kept_rows(docs, rules)


def keep_by_network(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose bytes the quality network scores below 0.3.

    The network learns from the whole documents table: the stages before have
    removed most of the bad texts that it needs as examples."""
    network = jobs.train_network(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return docs.where(jobs.score_column(network, F.col("text")) >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Rows without an id are kept, and so are all rows with the id that is kept."""
    groups = written(jaccard.similar_groups(docs), "pipeline_groups")
    gone = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def protect(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_private(docs, jobs.private_key())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality network", keep_by_network),
    ("near copies", drop_copies),
    ("personal data", protect),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
