"""Token counts of whole texts, kept in a table so that no text is encoded twice.

The table holds one count for each digest of a text and digest of a tokenizer's
file. Texts are compared by digest, on narrow rows; only one text for each digest
that the table lacks is encoded, and its count is appended. A file that changes
has another digest, so counts of an older version never mix in.

Most texts are encoded where they are read. A filter of fixed size marks the
hashes of texts that may be repeated or counted already; only marked texts have
to meet the list of missing ones, which may move them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from newsflow.llm.tables import written
from newsflow.llm.token_ids import TokenCache

#: Bits of the filter, sent to every task as 64-bit cells. Fuller filters only move more texts.
BITS = 1 << 24

STORED = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())])


@lru_cache(maxsize=2)
def counter(file: bytes) -> Callable[[str], int]:
    """Counts a text's tokens by a tokenizers .json or a sentencepiece .model file's content.

    No begin, end or padding tokens are added and nothing is cut off. A worker
    process keeps the tokenizer from task to task."""
    if not file.lstrip().startswith(b"{"):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=file)
        return lambda text: len(pieces.encode(text))
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    splits = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(splits, ByteLevel) or splits.add_prefix_space or not splits.use_regex:
        return lambda text: len(encode(text))
    # Such a vocabulary never joins words, unless a text spells out an added token.
    words, added = TokenCache(encode), [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return lambda text: len(encode(text)) if any(t in text for t in added) else len(words.ids(text)) // 4


def normal(text: Column) -> Column:
    """The form of a text that is digested and counted: null is empty, bytes that aren't UTF-8 are replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, tokenizer: bytes, store: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, which holds doc_id and text.

    ``tokenizer`` is the content of the tokenizer's file and ``store`` the folder
    of the table of counts, which need not exist yet. Null texts count as empty.
    Ids may be null or repeated. Runs that share a store at the same time may
    both encode a text; its count is still used once."""
    spark, version = docs.sparkSession, hashlib.sha256(tokenizer).hexdigest()
    docs = docs.select("doc_id", normal(F.col("text")).alias("text"))
    bit = F.pmod(F.xxhash64("text"), F.lit(BITS))
    digests = written(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), bit.alias("bit"),
                                  F.unhex(F.sha2("text", 256)).alias("digest")), "token_digests")
    path = f"{store.rstrip('/')}/{version}"
    # Appending no rows makes the folder, so that the first run can read it too.
    spark.createDataFrame([], STORED).write.mode("append").parquet(path)
    stored = spark.read.schema(STORED).parquet(path).select("digest", F.lit(True).alias("known")).distinct()
    different = written(digests.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.max("bit").alias("bit"), F.count(F.lit(1)).alias("n"))
        .join(stored, "digest", "left"), "token_texts")
    marks = written(different.where("known or n > 1").groupBy(F.expr("bit div 64").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("marks")), "token_marks")

    def marked(rows: DataFrame, yes: bool) -> DataFrame:
        there = rows.join(F.broadcast(marks), F.expr("bit div 64") == marks.cell, "left")
        return there.where(F.expr("getbit(coalesce(marks, 0L), int(bit % 64))") == int(yes)).select(rows["*"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = counter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"digest": [hashlib.sha256(t.encode()).digest() for t in batch["text"]],
                                "n_tokens": [tokens(t) for t in batch["text"]]})

    missing = marked(different.where("known is null"), True).select("id")
    texts = docs.withColumn("bit", bit)
    moved = marked(texts, True).join(missing, texts.doc_id.eqNullSafe(missing.id), "left_semi")
    marked(texts, False).union(moved).select("text").mapInPandas(count, STORED).write.mode("append").parquet(path)
    # Stored apart from the join, so that Spark can split a text that very many rows share.
    counts = written(spark.read.schema(STORED).parquet(path).join(different, "digest", "left_semi")
                     .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token_counts_used")
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
