"""The ``news`` catalog table: an external CSV table over enriched-article files.

The table is declared with the enriched schema and the same CSV options the
writer uses, so the catalog reads exactly what ``csv_store`` writes. It is
external (created with a LOCATION): dropping it keeps the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from newsflow.schemas import ENRICHED_DDL
from newsflow.session import checkpoint_root
from newsflow.sources import csv_store

NEWS_DB = "news_db"
NEWS_TABLE = "news"


def table_for(location: str) -> str:
    """A table name that belongs to one folder."""
    return f"{NEWS_TABLE}_{hashlib.sha1(location.rstrip('/').encode()).hexdigest()[:12]}"


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain(a) == _plain(b)


def ensure_news_table(spark: SparkSession, location: str, db: str = NEWS_DB,
                      table: str = NEWS_TABLE, move: bool = False, by_day: bool = False,
                      compression: str = "none") -> str:
    """Create database ``db`` and external table ``db.table`` over ``location``.

    Both are created only when missing, so running it again succeeds. A table
    that already exists over another folder is pointed at ``location`` only
    with ``move``; otherwise a ValueError says where it is.
    With ``by_day`` the table has a partition for each day's subfolder. Files that
    are loaded into a new table are written with ``compression``.
    Returns the qualified table name.
    """
    name = f"{db}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    options = ", ".join(f"{k} {_quote(v)}" for k, v in (csv_store.CSV_OPTIONS | {"compression": compression}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ENRICHED_DDL}{', day DATE' if by_day else ''}) USING csv "
              f"OPTIONS ({options}) {'PARTITIONED BY (day) ' if by_day else ''}LOCATION {_quote(location)}")
    if by_day:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    if not _same_path(there := _location(spark, name), location):
        if not move:
            raise ValueError(f"{name} lies over {there}; give move=True to point it at {location}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(location)}")
    spark.sql(f"REFRESH TABLE {name}")
    return name


def claim_news_table(spark: SparkSession, location: str, by_day: bool = False, compression: str = "none") -> str:
    """Make ``news_db.news`` the table over ``location`` and return its name.

    A table that a job left over its own work folder is replaced; its files stay.
    One over any other folder stays as it is; the new table then has a name of its own.
    With ``by_day`` the folder has a subfolder ``day=yyyy-mm-dd`` for each day."""
    name, table = f"{NEWS_DB}.{NEWS_TABLE}", NEWS_TABLE
    if spark.catalog.tableExists(name):
        there = _plain(_location(spark, name) or "")
        if there == _plain(location) or there.startswith(_plain(f"{checkpoint_root(spark)}/newsflow/")):
            if there != _plain(location) or by_day:
                spark.sql(f"DROP TABLE {name}")
        else:
            table = table_for(location)
    return ensure_news_table(spark, location, table=table, by_day=by_day, compression=compression)


def load_into_table(spark: SparkSession, csv_path: str, name: str = f"{NEWS_DB}.{NEWS_TABLE}") -> None:
    """Append the rows of an enriched CSV folder to the table, keeping its rows.

    The loaded files are read, not moved: they stay where they were.
    """
    rows = spark.read.schema(spark.table(name).schema).options(**csv_store.CSV_OPTIONS).csv(csv_path)
    rows.write.insertInto(name)
    spark.sql(f"REFRESH TABLE {name}")


def read_news_table(spark: SparkSession, name: str = f"{NEWS_DB}.{NEWS_TABLE}") -> DataFrame:
    """All rows of the news table, with null strings read as ''."""
    return csv_store.blank_nulls(spark.table(name))
