"""The newsflow text, date and message rules written as DuckDB SQL.

These fragments restate the column expressions of ``newsflow.functions`` in
another engine's SQL, so a job's result can be checked against an
independent computation over the same tables (see ``newsflow.plans.oracle``).
"""

from __future__ import annotations

# Same white-space set as newsflow.functions.text.WHITESPACE_RUN, RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}\p{Zs}]+"

PUBLISHED_AT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"

ARTICLE_KEYS = "['author', 'content', 'date_published', 'description', 'keywords', 'source', 'title']"
FIELDS = ("keywords", "title", "source", "author", "description", "date_published", "content")
ENRICHED = FIELDS + ("most_common_word", "most_common_count", "keyword_count")


def clean(x: str) -> str:
    return (f"regexp_replace(trim(regexp_replace(lower(coalesce({x}, '')), '{WS}', ' ', 'g'), ' '), "
            f"'[^a-z0-9 ]', '', 'g')")


def tokens(x: str) -> str:
    return f"list_filter(regexp_split_to_array(coalesce({x}, ''), '{WS}'), lambda t: t <> '')"


def space_tokens(x: str) -> str:
    return f"list_filter(string_split(coalesce({x}, ''), ' '), lambda t: t <> '')"


def published_at(x: str) -> str:
    """TIMESTAMPTZ of a publishedAt string, NULL when it does not parse."""
    g = [f"regexp_extract({x}, '{PUBLISHED_AT}', {i})" for i in range(1, 5)]
    frac = f"rpad(substr({g[2]}, 1, 6), 6, '0')"
    zone = f"CASE WHEN {g[3]} IN ('', 'Z') THEN '+00:00' ELSE {g[3]} END"
    text = f"{g[0]} || ' ' || {g[1]} || '.' || {frac} || {zone}"
    return f"CASE WHEN regexp_matches({x}, '{PUBLISHED_AT}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def day_of(x: str) -> str:
    """DATE of a 'yyyy-MM-dd' string, NULL when absent or invalid."""
    return rf"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_cast({x} AS DATE) END"


def day_start(d: str) -> str:
    return f"to_timestamp(CAST(({d} - DATE '1970-01-01') AS BIGINT) * 86400)"


def utc_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def window_start(ts: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"to_timestamp(CAST(floor(epoch_us({ts}) / {us}) AS BIGINT) * {seconds})"


def window_end(ts: str, seconds: int) -> str:
    return f"({window_start(ts, seconds)} + INTERVAL {seconds} SECOND)"


def records(topic: str = "world-news") -> str:
    """Distinct records of a topic with their payload text (CTE body)."""
    return (f"SELECT DISTINCT ON (topic, \"partition\", \"offset\") \"partition\", \"offset\", \"timestamp\", "
            f"key, value, decode(value) AS txt FROM news_messages WHERE topic = '{topic}'")


def reason(txt: str = "txt") -> str:
    ok = f"json_valid({txt})"
    return (f"CASE WHEN {txt} IS NULL OR {txt} = '' THEN 'null_value' "
            f"WHEN NOT {ok} THEN 'not_json' "
            f"WHEN json_type({txt}) <> 'OBJECT' THEN 'not_object' "
            f"WHEN list_sort(list_distinct(json_keys({txt}))) <> {ARTICLE_KEYS} THEN 'wrong_keys' "
            f"WHEN coalesce(json_type({txt}, '$.keywords'), 'NULL') <> 'VARCHAR' THEN 'bad_keywords' "
            f"ELSE 'accepted' END")


def field(txt: str, name: str) -> str:
    return f"json_extract_string({txt}, '$.{name}')"


def permissive(txt: str, name: str) -> str:
    """A field of a payload that is a JSON object; NULL otherwise."""
    return (f"CASE WHEN json_valid({txt}) THEN CASE WHEN json_type({txt}) = 'OBJECT' "
            f"THEN {field(txt, name)} END END")


def word_stats(rel: str, key: str, content: str, keyword: str) -> str:
    """CTE chain adding most_common_word/count and keyword_count to ``rel``.

    ``rel`` must have the column ``key``; ``content`` and ``keyword`` are
    expressions over it. Ends with a relation named ``stats``.
    """
    return f"""
    __tok AS (SELECT {key} AS __k, {tokens(content)} AS tok, {keyword} AS kw FROM {rel}),
    __each AS (SELECT __k, unnest(tok) AS w, unnest(range(len(tok))) AS pos FROM __tok),
    __wc AS (SELECT __k, w, count(*) AS n, min(pos) AS p FROM __each GROUP BY __k, w),
    __best AS (SELECT __k, first(w ORDER BY n DESC, p ASC) AS w, max(n) AS n FROM __wc GROUP BY __k),
    stats AS (SELECT t.__k, coalesce(b.w, '') AS most_common_word,
                     CAST(coalesce(b.n, 0) AS INTEGER) AS most_common_count,
                     CAST(CASE WHEN coalesce(t.kw, '') = '' THEN 0
                          ELSE len(list_filter(t.tok, lambda x: x = t.kw)) END AS INTEGER) AS keyword_count
              FROM __tok t LEFT JOIN __best b USING (__k))"""


def normalized_articles(keywords: str = "halvern") -> str:
    """CTE ``norm`` of normalised corpus articles stamped with ``keywords``."""
    kw = clean(clean(f"'{keywords}'"))
    return f"""norm AS (SELECT article_id, {kw} AS keywords, {clean('title')} AS title,
                  source.name AS source, author, {clean('description')} AS description,
                  publishedAt AS date_published, {clean('content')} AS content FROM news_articles)"""


def enriched_corpus(keywords: str = "halvern") -> str:
    """CTE chain ending in ``enriched``: the enriched corpus, keyed by article_id."""
    cols = ", ".join(f"n.{c}" for c in FIELDS)
    return f"""{normalized_articles(keywords)},
    {word_stats('norm', 'article_id', 'content', 'keywords')},
    enriched AS (SELECT n.article_id, {cols}, s.most_common_word, s.most_common_count, s.keyword_count
                 FROM norm n JOIN stats s ON s.__k = n.article_id)"""


def blank(c: str) -> str:
    return f"coalesce({c}, '') AS {c}"


def csv_view(rel: str) -> str:
    """Rows of ``rel`` as read back from CSV: null strings become ''."""
    cols = [blank(c) for c in FIELDS] + [blank("most_common_word"), "most_common_count", "keyword_count"]
    return f"SELECT {', '.join(cols)} FROM {rel}"


def consumer_rows(topic: str = "world-news") -> str:
    """CTE chain ending in ``consumed``: accepted topic records, enriched."""
    once = clean(field("txt", "keywords"))
    others = ", ".join(f"{field('txt', c)} AS {c}" for c in FIELDS if c != "keywords")
    return f"""recs AS ({records(topic)}),
    checked AS (SELECT *, {reason('txt')} AS reason FROM recs),
    accepted AS (SELECT "partition", "offset", row_number() OVER () AS rid,
                        {once} AS kw_once, {others} FROM checked WHERE reason = 'accepted'),
    {word_stats('accepted', 'rid', 'content', 'kw_once')},
    consumed AS (SELECT a."partition", a."offset", {clean('a.kw_once')} AS keywords,
                        a.title, a.source, a.author, a.description, a.date_published, a.content,
                        s.most_common_word, s.most_common_count, s.keyword_count
                 FROM accepted a JOIN stats s ON s.__k = a.rid)"""


def news_table(topic: str = "world-news") -> str:
    """CTE chain ending in ``news``: the news table loaded from the topic."""
    return f"""{consumer_rows(topic)},
    news AS ({csv_view('consumed')})"""
