"""DuckDB SQL that states the result of each job whose result SQL can state.

The SQL reads the news tables registered as views under their own names
(news_articles, news_sources, search_requests, search_responses,
news_messages). Each statement is defined beside its job; this module only
collects them by job name.
"""

from __future__ import annotations

from newsflow.plans import articles, ingest, messages, reports, search, storage


def oracle_queries() -> dict[str, str]:
    return {
        "clean_text": articles.CLEAN_TEXT_SQL,
        "tokenize": articles.TOKENIZE_SQL,
        "normalize_keywords": articles.NORMALIZE_KEYWORDS_SQL,
        "normalize_articles": articles.NORMALIZE_ARTICLES_SQL,
        "term_frequencies": articles.TERM_FREQUENCIES_SQL,
        "most_common_word": articles.MOST_COMMON_WORD_SQL,
        "keyword_count": articles.KEYWORD_COUNT_SQL,
        "enrich_articles": articles.ENRICH_ARTICLES_SQL,
        "article_label": articles.ARTICLE_LABEL_SQL,
        "filter_keywords": search.FILTER_KEYWORDS_SQL,
        "filter_language": search.FILTER_LANGUAGE_SQL,
        "filter_sources": search.FILTER_SOURCES_SQL,
        "filter_dates": search.FILTER_DATES_SQL,
        "article_search": search.ARTICLE_SEARCH_SQL,
        "search_page": search.SEARCH_PAGE_SQL,
        "search_hit_count": search.SEARCH_HIT_COUNT_SQL,
        "raw_article_scan": search.RAW_ARTICLE_SCAN_SQL,
        "union_searches": search.UNION_SEARCHES_SQL,
        "daily_source_counts": search.DAILY_SOURCE_COUNTS_SQL,
        "search_fetch_status": search.SEARCH_FETCH_STATUS_SQL,
        "article_catalogue": search.ARTICLE_CATALOGUE_SQL,
        "source_directory_coverage": search.SOURCE_DIRECTORY_COVERAGE_SQL,
        "batch_request_search": search.BATCH_REQUEST_SEARCH_SQL,
        "request_hit_counts": search.REQUEST_HIT_COUNTS_SQL,
        "search_comparison": search.SEARCH_COMPARISON_SQL,
        "topic_replay": messages.TOPIC_REPLAY_SQL,
        "decode_strict": messages.DECODE_STRICT_SQL,
        "decode_permissive": messages.DECODE_PERMISSIVE_SQL,
        "message_reject_counts": messages.MESSAGE_REJECT_COUNTS_SQL,
        "consumer_enrich_csv": ingest.CONSUMER_ENRICH_CSV_SQL,
        "news_table_load": ingest.NEWS_TABLE_LOAD_SQL,
        "csv_roundtrip": storage.CSV_ROUNDTRIP_SQL,
        "external_table": storage.EXTERNAL_TABLE_SQL,
        "load_into_table": storage.LOAD_INTO_TABLE_SQL,
        "save_modes": storage.SAVE_MODES_SQL,
        "source_counts": reports.SOURCE_COUNTS_SQL,
        "word_totals": reports.WORD_TOTALS_SQL,
        "source_word_totals": reports.SOURCE_WORD_TOTALS_SQL,
        "top_sources": reports.TOP_SOURCES_SQL,
        "top_words": reports.TOP_WORDS_SQL,
        "source_words_first_n": reports.SOURCE_WORDS_FIRST_N_SQL,
        "top_words_per_source": reports.TOP_WORDS_PER_SOURCE_SQL,
        "keyword_hit_totals": reports.KEYWORD_HIT_TOTALS_SQL,
        "corpus_top_words": reports.CORPUS_TOP_WORDS_SQL,
        "search_top_words": reports.SEARCH_TOP_WORDS_SQL,
    }
