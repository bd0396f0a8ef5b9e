"""JSON message codecs for article records, as column expressions.

Messages carry one article as a JSON object with exactly seven keys. The
encoder writes every key, nulls included; the strict decoder accepts only
objects with exactly those keys and a string ``keywords``; the permissive
decoder reads whatever fields it can, as Spark's streaming jobs do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsflow.schemas import ARTICLE_FIELDS

# Reasons a strict decode rejects a record, in the order they are tested.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
WRONG_KEYS = "wrong_keys"
BAD_KEYWORDS = "bad_keywords"
ACCEPTED = "accepted"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_article(*fields: str) -> Column:
    """JSON text of the seven article fields; null fields are written as null."""
    names = fields or ARTICLE_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def value_text(value) -> Column:
    """A binary payload as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def strict_text(value) -> Column:
    """A binary payload as text, or null when it is not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def _parsed(text: Column, read: Callable[[Column], Column] = lambda payload: payload) -> Column:
    """What ``read`` makes of JSON text as a VARIANT; SQL null when it is not one whole JSON value.

    The text is parsed once, in an array in front of its own hash. Spark's parser
    stops after the first value, so only a text that is one whole value leaves
    the hash in second place. Of a key given twice the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # The lambda binds the parsed value, which several expressions read.
    return F.get(F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, read(F.try_variant_get(v, "$[0]", "variant")))), F.lit(0))


def parse_payload(value) -> Column:
    """The payload's JSON value as a VARIANT; SQL null for null, empty or invalid JSON."""
    return _parsed(strict_text(value))


def object_keys(payload) -> Column:
    """Sorted keys of a JSON-object VARIANT; null for anything else."""
    as_map = F.try_variant_get(_col(payload), "$", "map<string,variant>")
    return F.array_sort(F.map_keys(as_map))


def reject_reason(value, payload, keys) -> Column:
    """Why a strict decode rejects the record, or ``accepted``.

    ``keys`` is ``object_keys(payload)``, null unless the payload is a JSON
    object. The first reason that applies wins: null or empty value, not JSON
    (as UTF-8), not an object, key set other than the seven article keys, and
    null or non-string keywords.
    """
    v = _col(value)
    p = _col(payload)
    k = _col(keys)
    expected = F.array(*[F.lit(name) for name in sorted(ARTICLE_FIELDS)])
    kw_type = F.schema_of_variant(F.variant_get(p, "$.keywords", "variant"))
    return (F.when(v.isNull() | (F.length(v) == 0), F.lit(NULL_VALUE))
            .when(p.isNull(), F.lit(NOT_JSON))
            .when(k.isNull(), F.lit(NOT_OBJECT))
            .when(k != expected, F.lit(WRONG_KEYS))
            .when(kw_type != "STRING", F.lit(BAD_KEYWORDS))
            .otherwise(F.lit(ACCEPTED)))


def payload_field(payload, name: str) -> Column:
    """One top-level field of a VARIANT payload as a string (JSON null gives null)."""
    return F.try_variant_get(_col(payload), f"$.{name}", "string")


def permissive_fields(value) -> Column:
    """Struct of the seven article fields read from a payload: missing fields are
    null, extra keys ignored, and a payload that is not a JSON object gives nulls."""
    return _parsed(value_text(value), lambda payload: F.struct(
        *[payload_field(payload, name).alias(name) for name in ARTICLE_FIELDS]))


def string_source(value) -> Column:
    """The payload's source if it is a JSON string, else null."""
    source = _parsed(value_text(value), lambda payload: F.try_variant_get(payload, "$.source", "variant"))
    return F.get(F.transform(F.array(source), lambda v: F.when(
        F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))), F.lit(0))
