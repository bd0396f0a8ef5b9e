"""Jobs over the training-data tables: each takes the session and the tables' folder."""

from __future__ import annotations

import os
import secrets
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import alignment as AL
from newsflow.llm import byte_bpe as BB
from newsflow.llm import byte_network as BN
from newsflow.llm import jaccard as J
from newsflow.llm import licences as LI
from newsflow.llm import packing as PK
from newsflow.llm import quality_rules as QR
from newsflow.llm import surrogates as S
from newsflow.llm import token_counts as TC
from newsflow.llm import vectors as V
from newsflow.llm import warc as W
from newsflow.llm.tables import read, written
from newsflow.llm.token_ids import TokenCache
from newsflow.session import new_work_dir


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base checks and the learned rules keep it."""
    docs = read(spark, data_dir, "documents")
    rules = QR.learn_rules(QR.labelled_statistics(docs, read(spark, data_dir, "labels")))
    return QR.judge(docs, rules).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")


def licence_scan(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Licences named in every document or whose notice one of its text blocks contains.

    ``score`` is 1 where a licence is named, else the largest share of a
    notice's tokens in a block, if that reaches the threshold.
    """
    scanned = written(LI.scan(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "places", "lines"), "licence_scan")
    found = scanned.select("doc_id", "n_words", F.coalesce("places", F.array().cast(
        "array<struct<at:bigint,label:string>>")).alias("places"),
        LI.containment(LI.token_order(scanned), threshold).alias("notices"))
    base = F.array_sort(F.array_distinct("places.label"))
    labels = F.array_sort(F.array_union("places.label", "notices.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal pages once, and list the records read back from them."""
    path = new_work_dir(spark, "archive_pages")
    W.write_archive(read(spark, data_dir, "pages"), path)
    return W.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    ``tokenizers`` is the folder with the vocabulary files, by default the one
    that the environment variable TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = Path(folder, "byte_bpe_multi_50k.tiktoken").read_bytes()
    return BB.token_digests(read(spark, data_dir, "documents"), ranks)


@lru_cache(maxsize=1)
def _english_tokens(ranks: bytes) -> TokenCache:
    """Token ids of the English byte-level vocabulary; a worker process keeps the cache from task to task."""
    return TokenCache(tiktoken.Encoding("byte_bpe_50k", pat_str=BB.PATTERN, mergeable_ranks=BB.read_ranks(ranks),
                                        special_tokens={}).encode_ordinary)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                     window: int = 1024) -> DataFrame:
    """Place the tokens of every document, cut where needed, in sequences of ``window`` tokens."""
    return pack_texts(read(spark, data_dir, "documents"), tokenizers, window)


def pack_texts(docs: DataFrame, tokenizers: str | None = None, window: int = 1024) -> DataFrame:
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    return PK.pack(PK.token_pieces(docs, lambda text: _english_tokens(ranks).ids(text), window), window)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 90 % of their distinct three-word shingles."""
    return J.similar_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def train_network(docs: DataFrame, labels: DataFrame, per_label: int = 1200, longest: int = 50_000) -> BN.Network:
    """Fit the byte network on at most ``per_label`` documents of each quality label.

    Only labels whose document id has a CRC-32 that five does not divide are
    learned from. The sample is drawn by a hash of the id among texts of up to
    ``longest`` characters, which bounds what the driver holds."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    short = docs.select("doc_id", "text").where(F.length("text") <= longest)
    # Only ids whose text is there are drawn, so that none of the places in the sample stays empty.
    usable = written(known.select("doc_id", "quality").distinct().join(short.select("doc_id"), "doc_id", "left_semi"),
                     "network_labels")
    picked = reduce(DataFrame.union, [
        usable.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)])
    texts = short.join(F.broadcast(picked), "doc_id")
    rows = [r for k in (0, 1) for r in texts.where(F.col("quality") == k)
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()]
    return BN.train([r.text for r in rows], np.array([r.quality for r in rows]))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_column(network: BN.Network, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(BN.score(batch, network))

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, from its bytes alone."""
    docs = read(spark, data_dir, "documents")
    network = train_network(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(network, F.col("text")).alias("score"))
            .select("*", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more; ``kept`` marks one vector a group."""
    rows = V.similar_vectors(read(spark, data_dir, "embeddings"))
    return rows.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def private_key(name: str = "SURROGATE_KEY") -> bytes:
    """The secret that surrogates depend on, from an environment variable.

    If that isn't set, a new one is drawn: surrogates then differ from run to run, and nobody can trace them back."""
    return os.environ[name].encode() if name in os.environ else secrets.token_bytes(32)


def surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in its text replaced by surrogates."""
    return S.replace_private(read(spark, data_dir, "documents"), private_key())


def token_lengths(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024,
                  store: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    ``tokenizer`` is the path of a tokenizer's file, by default byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names. Give ``store``, a shared folder, to
    keep counts from run to run; without it this run starts with none."""
    file = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()
    counts = TC.token_counts(read(spark, data_dir, "documents"), file, store or new_work_dir(spark, "token_counts"))
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens that two vocabularies make of every document, and score each document's links.

    Tokens of the English byte-level vocabulary come first, those of the piece
    vocabulary second. ``groups_sha256`` digests the list of groups."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = AL.align(read(spark, data_dir, "documents"), Path(folder, "byte_bpe_50k.tiktoken").read_bytes(),
                       Path(folder, "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = written(aligned.select("*", digest.alias("groups_sha256")).drop("groups"), "aligned_tokens")
    return AL.add_scores(aligned, AL.pair_counts(aligned))
