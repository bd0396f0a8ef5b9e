"""Language identification: learn each article's language from its text.

A Spark ML pipeline: character 1- and 3-grams of the lower-cased title,
description and content are hashed into a fixed-width count vector and a
multinomial naive Bayes model is fit on the articles whose language code is
known (lower-cased). Training is a distributed aggregation; the fitted model
is a (labels x features) matrix, bounded by the parameters, not the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def char_grams(chars: str) -> Column:
    """Character unigrams and trigrams of the whole text, from its ``chars`` column."""
    c = F.col(chars)
    n = F.size(c)
    tri = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3),
                                      lambda i: F.concat(F.get(c, i), F.get(c, i + 1), F.get(c, i + 2))))
    return F.concat(c, F.coalesce(tri, F.array().cast("array<string>")))


def with_grams(articles: DataFrame) -> DataFrame:
    """Articles plus ``grams``: character 1- and 3-grams of the lower-cased
    title, description and content. The text is split into characters once,
    so each gram is an O(1) array lookup."""
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("description"), F.col("content")))
    staged = articles.withColumn("__chars", F.split(text, ""))
    return staged.withColumn("grams", char_grams("__chars")).drop("__chars")


def fit(articles: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit the language model on articles with a known language code."""
    labelled = with_grams(articles.where(F.col("language").isNotNull())
                          .withColumn("label_code", F.lower("language")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_code", outputCol="label"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ])
    return pipeline.fit(labelled)


def predict(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """(article_id, predicted_language) for every article."""
    indexer, hashing, bayes = model.stages
    scored = bayes.transform(hashing.transform(with_grams(articles)))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_language",
                            labels=indexer.labels)
    return to_code.transform(scored).select("article_id", "predicted_language")


def identify_languages(articles: DataFrame) -> DataFrame:
    """Train on the labelled articles and predict a code for every article."""
    return predict(fit(articles), articles)
