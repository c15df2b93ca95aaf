"""Independent DuckDB reference SQL for the news queries."""

from signalmill.plans.text_sql import (
    ASCII_SPACE,
    UNICODE_SPACE,
    fold_to_ascii,
    lemmatize,
    build_tfidf_ctes,
    remove_urls,
)

_URL_PATTERN = (
    r"(http|ftp)s?://(([a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?\.)+[a-z0-9-]{2,}\.?|localhost|\d{1,3}(\.\d{1,3}){3})"
    rf"(:\d+)?(/?|[/?][^{ASCII_SPACE}]+)"
)

URL_CATEGORIES = """
SELECT article_id,
    CASE WHEN host LIKE '%velquill.example%' OR host LIKE '%korvane.example%' THEN lower(segments[1])
         WHEN host LIKE '%nalwave.example%' AND segments[1] = 'sections' AND len(segments) > 1 THEN lower(segments[2])
         ELSE 'other' END AS url_category,
    CASE WHEN named = 'tech' THEN 'technology' WHEN named IS NOT NULL THEN named
         WHEN url ILIKE '%korvane.example%' THEN 'business' WHEN url ILIKE '%nalwave.example%' THEN 'world'
         END AS inferred_category
FROM (
    SELECT article_id, url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
        string_split(trim(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '/'), '/') AS segments,
        list_filter(
            ['technology', 'tech', 'science', 'business', 'sports', 'politics', 'world', 'health', 'entertainment'],
            lambda name: contains(lower(url), '/' || name || '/'))[1] AS named
    FROM news_articles)"""

VALIDATION = rf"""
SELECT article_id,
    coalesce(regexp_full_match(url, '{_URL_PATTERN}', 'i'), false) AS url_valid,
    coalesce(regexp_matches(title, '[^{UNICODE_SPACE}]'), false) AS title_valid,
    coalesce(length(text) BETWEEN 100 AND 50000, false) AS length_valid,
    written IS NOT NULL AS date_valid,
    url_valid AND title_valid AND length_valid AND date_valid AS is_valid,
    coalesce(written, DATE '2026-01-01') AS published_date
FROM (SELECT *, if(regexp_matches(published, '^\d{{4}}-\d\d-\d\d') AND published >= '0001',
                   try_cast(published[:10] AS DATE), NULL) AS written
      FROM news_articles)"""

PREVIEWS = rf"""
SELECT article_id,
    regexp_replace(ltrim(ltrim(title, '0123456789'), '.) '), '^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$', '', 'g')
        AS headline,
    if(length(text) <= 400, text, regexp_replace(text[:400], '[{ASCII_SPACE}]+$', '') || '…') AS preview,
    if(published <> '', replace(published[:19], 'T', ' '), '—') AS published_text,
    if(length(name) > 255, name[:251] || '.txt', name) AS file_name
FROM (SELECT article_id, published, coalesce(title, '') AS title, coalesce(text, '') AS text,
             trim(regexp_replace(coalesce(title, '') || '.txt', '[<>:"/\\|?*]', '_', 'g'), '. ') AS name
      FROM news_articles)"""

ARCHIVE_LINES = """
SELECT article_id, url, coalesce(title, '') AS title, coalesce(text, '') AS body,
    if(tags[:2] IN ('[''', '["') AND contains(tags[3:], tags[2]), split_part(tags[3:], tags[2], 1), NULL) AS category
FROM news_articles WHERE url <> '' AND tags <> ''"""

ARCHIVE_ARTICLES = (
    f"{ARCHIVE_LINES} QUALIFY article_id = min(article_id) OVER (PARTITION BY url)"
)


def _strip_markup(text: str) -> str:
    return f"""replace(replace(replace(replace(replace(replace(regexp_replace({text}, '<[A-Za-z/!][^>]*>', ' ', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&')"""


def _normalize_text(text: str, allowed_punctuation: str) -> str:
    return f"""lower(trim(regexp_replace(
        regexp_replace({text}, '[^A-Za-z0-9{ASCII_SPACE}{allowed_punctuation}]', '', 'g'), '[{ASCII_SPACE}]+', ' ', 'g')))"""


def _processed_articles_sql(articles_sql: str) -> str:
    without_numbers = (
        rf"regexp_replace({remove_urls(fold_to_ascii('body'))}, '\b\d+\b', '', 'g')"
    )
    return f"""
    WITH cleaned AS MATERIALIZED (
        SELECT article_id AS id, {_normalize_text(remove_urls(fold_to_ascii("title")), ".,!?;:''-")} AS cleaned_title,
               {_normalize_text(without_numbers, "")} AS cleaned_body, coalesce(nullif(category, ''), url_category) AS category
        FROM (SELECT * REPLACE ({_strip_markup("title")} AS title, {_strip_markup("body")} AS body)
              FROM ({articles_sql}))
        JOIN ({URL_CATEGORIES}) USING (article_id)),
    tokenised AS (
        SELECT id, regexp_extract_all(cleaned_title || ' ' || cleaned_body, '[a-z0-9'']+') AS tokens FROM cleaned)
    SELECT id AS article_id, cleaned_title, cleaned_body, processed_text, token_count, category, 'en' AS language
    FROM cleaned JOIN ({lemmatize("tokenised", 20, "stop_news")}) USING (id)"""


PROCESSED_ARTICLES = _processed_articles_sql(ARCHIVE_ARTICLES)
PROCESSED_ARCHIVE_LINES = _processed_articles_sql(ARCHIVE_LINES)

_CORPUS_COLUMNS = "article_id AS id, true AS is_fitted, regexp_extract_all(processed_text, '[a-z]{3,}') AS words"
_TFIDF_CTES = f"WITH corpus AS MATERIALIZED (SELECT {_CORPUS_COLUMNS} FROM ({PROCESSED_ARTICLES})), {build_tfidf_ctes(50_000)}"

VOCABULARY = f"{_TFIDF_CTES} SELECT * FROM vocabulary"

TERM_WEIGHTS = (
    f"{_TFIDF_CTES} SELECT id AS article_id, term, term_index, tf, weight FROM weights"
)

KEYWORDS = f"""{_TFIDF_CTES}
SELECT id AS article_id,
    (row_number() OVER (PARTITION BY id ORDER BY round(weight, 9) DESC, term))::INT AS term_rank, term, weight
FROM weights QUALIFY term_rank <= 20"""

SIMILAR_PAIRS = f"""{_TFIDF_CTES}
SELECT a.id AS article_id, b.id AS earlier_id, sum(a.weight * b.weight) AS similarity
FROM weights a JOIN weights b ON a.term_index = b.term_index AND b.id < a.id
GROUP BY ALL HAVING similarity >= 0.85"""

LABELLED_ARTICLES = f"""
SELECT article_id, processed_text, split_part(category, '|', 1) AS label,
       count(*) OVER (PARTITION BY label) AS class_size
FROM ({PROCESSED_ARTICLES}) WHERE token_count > 50 AND category <> '' QUALIFY class_size >= 10"""

TERM_REPORT = f"""
WITH corpus AS MATERIALIZED (SELECT {_CORPUS_COLUMNS}, label, class_size FROM ({LABELLED_ARTICLES})), {build_tfidf_ctes(5_000)},
scored AS (
    SELECT 'class_term' AS section, label, term AS item, sum(weight) / min(class_size) AS score
    FROM weights JOIN corpus USING (id) GROUP BY ALL
    UNION ALL SELECT 'top_idf', '', term, idf FROM vocabulary)
SELECT section, label,
    (row_number() OVER (PARTITION BY section, label ORDER BY round(score, 9) DESC, item))::INT AS item_rank, item, score
FROM scored QUALIFY item_rank <= if(section = 'top_idf', 50, 30)
UNION ALL SELECT 'size', '', 1, 'documents', count(*) FROM corpus
UNION ALL SELECT 'size', '', 2, 'classes', count(DISTINCT label) FROM corpus
UNION ALL SELECT 'size', '', 3, 'vocabulary', count(*) FROM vocabulary
UNION ALL SELECT 'size', '', 4, 'unigrams', count(*) FROM vocabulary WHERE term NOT LIKE '% %'
UNION ALL SELECT 'size', '', 5, 'bigrams', count(*) FROM vocabulary WHERE term LIKE '% %'"""
