"""CSV folders of enriched articles, and writes in create, append or overwrite mode.

Files are UTF-8 unless another encoding is asked for, quote-aware (RFC 4180 doubling of quotes), one header line
per part file, and keep leading and trailing spaces. They are read back with
a declared schema, so a comma, quote, CR or LF inside a field never shifts or
splits a row. CSV cannot tell null from '': string columns read back as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.schemas import ENRICHED, ENRICHED_FIELDS

# Save modes: create fails when the path exists, append keeps existing rows,
# overwrite replaces them.
CREATE = "errorifexists"
APPEND = "append"
OVERWRITE = "overwrite"
SAVE_MODES = {"create": CREATE, "append": APPEND, "overwrite": OVERWRITE,
              CREATE: CREATE, "error": CREATE}

# Options shared by writer, reader and the catalog table over the files.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_mode(mode: str) -> str:
    """Spark save mode for 'create', 'append' or 'overwrite'."""
    try:
        return SAVE_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown save mode {mode!r}: use create, append or overwrite") from None


def write_csv(df: DataFrame, path: str, mode: str = "create", encoding: str = "UTF-8",
              compression: str = "none") -> None:
    """Write ``df`` as a CSV folder (one part file per task, each with a header).

    The write fails if ``encoding`` lacks a character of the text."""
    if not encoding.lower().startswith("utf"):
        # The CSV writer would put a question mark for a missing character; encode() raises an error.
        df = df.select(*[F.decode(F.encode(F.col(f.name), encoding), encoding).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    df.write.mode(save_mode(mode)).options(**CSV_OPTIONS | {"encoding": encoding, "compression": compression}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV folder with a declared schema; null strings become ''."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS | {"encoding": encoding}).csv(path)
    return blank_nulls(df)


def blank_nulls(df: DataFrame) -> DataFrame:
    """Replace null strings by '' (CSV does not keep the difference)."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def write_enriched_csv(enriched: DataFrame, path: str, mode: str = "create", compression: str = "none") -> None:
    """Write the ten enriched-article columns, in table order, as CSV."""
    write_csv(enriched.select(*ENRICHED_FIELDS), path, mode, compression=compression)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an enriched-article CSV folder with the table schema."""
    return read_csv(spark, path, ENRICHED)
