"""Article operators: cleaning, normalisation, tokens and word statistics.

Everything here is row-wise: each article's text is in one row, so word
counts are computed inside that row with array functions. No operator in this
module shuffles, and all of them work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as X
from newsflow.schemas import ARTICLE_FIELDS

DEFAULT_KEYWORDS = "halvern"


def clean_article_text(articles: DataFrame, key: str = "article_id") -> DataFrame:
    """The cleaned title, description and content of each article."""
    return articles.select(
        key,
        X.clean_text("title").alias("title_clean"),
        X.clean_text("description").alias("description_clean"),
        X.clean_text("content").alias("content_clean"),
    )


def tokenize_content(articles: DataFrame, key: str = "article_id",
                     content: str = "content") -> DataFrame:
    """One row per white-space token of the raw content, with its 1-based position."""
    return (articles
            .select(key, F.posexplode(X.tokens(content)).alias("pos", "token"))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"), "token"))


def normalize_articles(raw: DataFrame, keywords: str | Column | None = DEFAULT_KEYWORDS,
                       keep: tuple[str, ...] = ("article_id",)) -> DataFrame:
    """Raw articles to flat normalised articles.

    ``keywords`` (a literal or a column, e.g. the request's typed keywords) is
    cleaned twice and stamped on every row; title, description and content are
    cleaned once (null gives ''); ``source`` is the source's display name;
    author and publish date are copied unchanged. ``keep`` columns pass through
    in front.
    """
    kw = keywords if isinstance(keywords, Column) else F.lit(keywords)
    return raw.select(
        *keep,
        X.clean_twice(kw).alias("keywords"),
        X.clean_text("title").alias("title"),
        F.col("source.name").alias("source"),
        F.col("author"),
        X.clean_text("description").alias("description"),
        F.col("publishedAt").alias("date_published"),
        X.clean_text("content").alias("content"),
    )


def add_word_stats(df: DataFrame, content: str = "content",
                   keyword: Column | str = "keywords", tokenizer=X.tokens) -> DataFrame:
    """Append ``most_common_word``, ``most_common_count`` and ``keyword_count``.

    Tokens are the white-space runs of ``content`` as stored. The leading word
    is the most frequent token, ties going to the one that occurs first;
    ('', 0) without tokens. ``keyword_count`` counts tokens equal to the whole
    ``keyword`` value (0 when it is ''). The token array is its own projection
    so it is split once per row. ``tokenizer`` may be ``text.space_tokens``
    when the content is already cleaned (only spaces remain), which gives the
    same tokens without a regex.
    """
    kw = F.col(keyword) if isinstance(keyword, str) else keyword
    cols = df.columns
    staged = (df
              .withColumn("__tok", tokenizer(content))
              .withColumn("__kw", kw)
              .withColumn("__lead", X.leading_word(X.sorted_positions("__tok"))))
    return staged.select(
        *cols,
        F.coalesce(F.col("__lead.w"), F.lit("")).alias("most_common_word"),
        F.coalesce(F.col("__lead.n"), F.lit(0)).cast("int").alias("most_common_count"),
        X.keyword_hits("__tok", "__kw").alias("keyword_count"),
    )


def enrich_articles(normalized: DataFrame) -> DataFrame:
    """Normalised articles plus their content word statistics.

    Statistics cover the normalised ``content`` only; the keyword count uses
    the stamped ``keywords``.
    """
    return add_word_stats(normalized, "content", "keywords", X.space_tokens)


def enrich_decoded(decoded: DataFrame) -> DataFrame:
    """Strictly decoded messages to enriched table rows.

    Statistics use the content as received; the keyword count uses the
    keywords as decoded (cleaned once), and the stored keywords are cleaned
    once more, as a consumer re-normalising the article does.
    """
    stats = add_word_stats(decoded, "content", "keywords")
    return stats.withColumn("keywords", X.clean_text("keywords"))


def enrich_checked(checked: DataFrame) -> DataFrame:
    """Enrich the output of a strict decode that keeps rejected records.

    Accepted records get their word statistics and twice-cleaned keywords as
    in ``enrich_decoded``; rejected ones keep null in those columns.
    """
    ok = F.col("reason") == "accepted"
    out = enrich_decoded(checked)
    for c in ("keywords", "most_common_word", "most_common_count", "keyword_count"):
        out = out.withColumn(c, F.when(ok, F.col(c)))
    return out


def term_frequencies(articles: DataFrame, key: str = "article_id") -> DataFrame:
    """Occurrences of each word of the cleaned content, per article.

    Counted inside each row from the sorted tokens, then exploded: no shuffle.
    """
    staged = (articles
              .select(key, X.space_tokens(X.clean_text("content")).alias("__tok"))
              .withColumn("__sorted", X.sorted_positions("__tok"))
              .withColumn("__starts", X.run_starts("__sorted"))
              .select(key, F.explode(X.word_runs("__sorted", "__starts")).alias("r")))
    return staged.select(key, F.col("r.w").alias("word"), F.col("r.n").cast("long").alias("count"))


def most_common_words(articles: DataFrame, key: str = "article_id") -> DataFrame:
    """Each article's most frequent cleaned-content word and its count."""
    stats = add_word_stats(articles.select(key, X.clean_text("content").alias("content")),
                           "content", F.lit(""), X.space_tokens)
    return stats.select(key, "most_common_word", "most_common_count")


def keyword_counts(articles: DataFrame, keywords: str | None = DEFAULT_KEYWORDS,
                   key: str = "article_id") -> DataFrame:
    """Tokens of each article's cleaned content equal to the cleaned-twice keywords."""
    kw = X.clean_twice(F.lit(keywords))
    return articles.select(
        key, X.keyword_hits(X.space_tokens(X.clean_text("content")), kw).alias("keyword_count"))


def article_labels(articles: DataFrame, key: str = "article_id") -> DataFrame:
    """The one-line headline label of each raw article."""
    return articles.select(key, X.headline_label("title", "source.name", "publishedAt").alias("label"))
