"""Story clusters: group articles that report the same story.

Articles are compared by MinHash signatures of their word 3-gram shingles
(title, description and content, lower-cased, truncation markers removed,
Unicode letters and digits kept). Locality-sensitive hashing puts each
signature into one bucket per band. Instead of pairing all articles of a
bucket, every article links to its bucket's smallest id (a star), and the
link is kept only when the two signatures agree on at least ``threshold``
of their positions. Clusters are the connected components of the kept links,
which also join articles that resemble each other only through a third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.components import connected_components

# "… [+123 chars]" or "... [+123 chars]" at the end of a service-truncated text.
TRUNCATION_MARKER = r"\s*(…|\.\.\.)?\s*\[\+\d+ chars\]\s*$"
NOT_WORD = r"[^\p{L}\p{N}]+"


def story_text(title="title", description="description", content="content"):
    """Lower-cased words of the article, truncation marker removed."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in (title, description)]
    body = F.regexp_replace(F.coalesce(F.col(content), F.lit("")), TRUNCATION_MARKER, "")
    text = F.lower(F.concat_ws(" ", *parts, body))
    return F.array_remove(F.split(F.trim(F.regexp_replace(text, NOT_WORD, " ")), " "), "")


def signatures(articles: DataFrame, num_hashes: int = 32, shingle: int = 3) -> DataFrame:
    """(article_id, sig) MinHash signatures.

    A text of fewer than ``shingle`` words is one shingle; a text without words
    gets a null signature and stays alone.
    """
    words = articles.select("article_id", story_text().alias("w"))
    shingles = words.select("article_id", F.when(F.size("w") >= shingle, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w"), F.lit(shingle)) - shingle),
        lambda i: F.xxhash64(F.concat_ws(" ", F.slice("w", i + 1, shingle))))))
        .when(F.size("w") > 0, F.array(F.xxhash64(F.concat_ws(" ", "w")))).alias("sh"))
    # One expression per hash function (not a lambda over seeds), so the
    # shingle array is computed once and shared by all of them.
    sig = F.array(*[F.array_min(F.transform("sh", lambda x, seed=seed: F.xxhash64(x, F.lit(seed))))
                    for seed in range(num_hashes)])
    return shingles.select("article_id", F.when(F.col("sh").isNotNull(), sig).alias("sig"))


def _similar(a, b, num_hashes: int) -> F.Column:
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return agree / F.lit(num_hashes)


def candidate_links(sigs: DataFrame, num_hashes: int = 32, bands: int = 8,
                    threshold: float = 0.6) -> DataFrame:
    """Verified (article_id, rep) links inside LSH buckets."""
    rows = num_hashes // bands
    band_keys = F.when(F.col("sig").isNotNull(), F.array(*[
        F.xxhash64(F.slice("sig", b * rows + 1, rows), F.lit(b)) for b in range(bands)])
    ).otherwise(F.array().cast("array<bigint>"))
    left = sigs.select("article_id", "sig", F.posexplode(band_keys).alias("band", "bucket")).checkpoint()
    found = None
    while True:
        # Each bucket's smallest id is compared with the others. Those unlike it
        # meet again without it, until no bucket has two articles left.
        reps = left.groupBy("band", "bucket").agg(F.min_by(F.struct("article_id", "sig"), "article_id").alias("rep"),
                                                  F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        met = (left.join(reps, ["band", "bucket"]).where(F.col("rep.article_id") != F.col("article_id"))
               .withColumn("linked", _similar(F.col("sig"), F.col("rep.sig"), num_hashes) >= threshold).checkpoint())
        links = met.where("linked").select("article_id", F.col("rep.article_id").alias("rep")).distinct()
        found = links if found is None else found.union(links)
        left = met.where("not linked").select("article_id", "sig", "band", "bucket")
        if left.isEmpty():
            return found.distinct()


def story_clusters(articles: DataFrame, num_hashes: int = 32, bands: int = 8,
                   threshold: float = 0.6) -> DataFrame:
    """(article_id, cluster_id, cluster_size): cluster_id is the smallest
    article id of the story; articles without a near copy are their own
    cluster of size 1."""
    # Signatures feed the buckets and the link check: write them once.
    sigs = signatures(articles, num_hashes).checkpoint()
    links = candidate_links(sigs, num_hashes, bands, threshold)
    groups = connected_components(links.select(F.col("article_id").alias("src"), F.col("rep").alias("dst")))
    labels = (articles.select(F.col("article_id").alias("id")).join(groups, "id", "left")
              .select("id", F.coalesce("label", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("article_id"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))
