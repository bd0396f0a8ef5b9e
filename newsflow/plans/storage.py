"""Storage jobs: CSV round trips, save modes and the news catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from newsflow.functions import duck_sql as Q
from newsflow.operators import articles as A
from newsflow.schemas import ENRICHED_FIELDS, NEWS_ARTICLES
from newsflow.session import new_work_dir
from newsflow.sources import catalog, csv_store
from newsflow.sources import tables as T


def enriched_corpus(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS) -> DataFrame:
    """Enriched corpus articles in the ten table columns (no article id)."""
    enriched = A.enrich_articles(A.normalize_articles(T.news_articles(spark, data_dir), keywords))
    return enriched.select(*ENRICHED_FIELDS)


def write_corpus_csv(spark: SparkSession, data_dir: str, path: str,
                     keywords: str = A.DEFAULT_KEYWORDS, mode: str = "create") -> None:
    """Write the enriched corpus for ``keywords`` as a CSV folder."""
    csv_store.write_enriched_csv(enriched_corpus(spark, data_dir, keywords), path, mode)


def csv_roundtrip(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS,
                  out_dir: str | None = None) -> DataFrame:
    """Write the enriched corpus as CSV and read it back with the table schema."""
    path = out_dir or new_work_dir(spark, "csv_roundtrip")
    write_corpus_csv(spark, data_dir, path, keywords)
    return csv_store.read_enriched_csv(spark, path)


def encoded_export(spark: SparkSession, data_dir: str, encoding: str = "utf-16",
                   out_dir: str | None = None) -> DataFrame:
    """Export the corpus texts as CSV in another text encoding and read the files back with it."""
    path = out_dir or new_work_dir(spark, "encoded_export")
    rows = T.news_articles(spark, data_dir).select("article_id", "title", "description", "content")
    csv_store.write_csv(rows, path, encoding=encoding)
    return csv_store.read_csv(spark, path, rows.schema, encoding)


def save_modes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exercise create, append and overwrite on one new path.

    Create with the 'en' articles; create again, which must fail and leave
    the data alone; overwrite with the 'de' articles; append the 'fr' ones.
    Returns the path read back: the 'de' and 'fr' articles.
    """
    path = out_dir or new_work_dir(spark, "save_modes")
    rows = T.news_articles(spark, data_dir).select("article_id", "language")
    schema = StructType([NEWS_ARTICLES["article_id"], NEWS_ARTICLES["language"]])
    csv_store.write_csv(rows.where(F.col("language") == "en"), path, "create")
    try:
        csv_store.write_csv(rows, path, "create")
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"create on the existing path {path} did not fail")
    csv_store.write_csv(rows.where(F.col("language") == "de"), path, "overwrite")
    csv_store.write_csv(rows.where(F.col("language") == "fr"), path, "append")
    return spark.read.schema(schema).options(**csv_store.CSV_OPTIONS).csv(path)


def external_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create database ``news_db`` and the external table ``news`` over the
    enriched-corpus CSV folder, then scan it."""
    path = out_dir or new_work_dir(spark, "external_table")
    write_corpus_csv(spark, data_dir, path)
    name = catalog.claim_news_table(spark, path)
    return catalog.read_news_table(spark, name)


def load_into_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a second CSV folder (keywords 'the') into the news table holding
    the corpus for 'halvern'; the table keeps both row sets."""
    out = out_dir or new_work_dir(spark, "load_into_table")
    write_corpus_csv(spark, data_dir, f"{out}/table", "halvern")
    write_corpus_csv(spark, data_dir, f"{out}/incoming", "the")
    name = catalog.claim_news_table(spark, f"{out}/table")
    catalog.load_into_table(spark, f"{out}/incoming", name)
    return catalog.read_news_table(spark, name)


# --- the same results in DuckDB SQL over the news tables -------------------

CSV_ROUNDTRIP_SQL = f"WITH {Q.enriched_corpus()} {Q.csv_view('enriched')}"

EXTERNAL_TABLE_SQL = CSV_ROUNDTRIP_SQL

LOAD_INTO_TABLE_SQL = (f"WITH {Q.enriched_corpus('halvern')} {Q.csv_view('enriched')} UNION ALL "
                       f"(WITH {Q.enriched_corpus('the')} {Q.csv_view('enriched')})")

SAVE_MODES_SQL = "SELECT article_id, language FROM news_articles WHERE language IN ('de', 'fr')"
