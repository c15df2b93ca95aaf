"""Independent DuckDB reference SQL for the social media post queries."""

from signalmill.plans.text_sql import (
    ASCII_SPACE,
    UNICODE_SPACE,
    fold_to_ascii,
    lemmatize,
    extract_raw_words,
    build_tfidf_ctes,
    remove_urls,
)

HASHED_POSTS = f"""
SELECT tweet_id, sha256(array_to_string(regexp_extract_all(lower(text), '[^{UNICODE_SPACE}]+'), ' ')) AS content_hash,
    topic, sentiment, text, length(text)::INT AS char_count,
    len(regexp_extract_all(text, '[^{UNICODE_SPACE}]+'))::INT AS token_count
FROM tweets WHERE user_id IS NOT NULL AND topic <> '' AND sentiment <> '' AND text <> ''"""

UNIQUE_POSTS = f"SELECT * FROM ({HASHED_POSTS}) QUALIFY tweet_id = min(tweet_id) OVER (PARTITION BY content_hash)"

SENTIMENT_DISTRIBUTION = f"""
SELECT sentiment, count(*) AS tweet_count, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / count(*) OVER () / count(*) AS class_weight
FROM ({UNIQUE_POSTS}) GROUP BY sentiment"""

PROCESSED_POSTS = f"""
WITH tokenised AS MATERIALIZED (
    SELECT tweet_id AS id, sentiment, regexp_extract_all(lower(regexp_replace(
        {remove_urls(fold_to_ascii("text"))}, '[^A-Za-z0-9{ASCII_SPACE}]', '', 'g')), '[a-z0-9]+') AS tokens
    FROM ({UNIQUE_POSTS}))
SELECT id AS tweet_id, sentiment, processed_text, token_count, 'english' AS language
FROM tokenised JOIN ({lemmatize("tokenised", 25, "stop_tweet")}) USING (id)"""

_TFIDF_CTES = f"""
WITH corpus AS MATERIALIZED (
    SELECT tweet_id AS id, sentiment AS label, sentiment IS NOT NULL AS is_fitted, {extract_raw_words("text")} AS words
    FROM tweets WHERE text IS NOT NULL), {build_tfidf_ctes(5_000)}"""

UNLABELLED_WEIGHTS = f"""{_TFIDF_CTES}
SELECT id AS tweet_id, term, term_index, weight FROM weights JOIN corpus USING (id) WHERE NOT is_fitted"""

NAIVE_BAYES_PROBABILITIES = f"""{_TFIDF_CTES},
term_sums AS (SELECT label, term, sum(weight) AS w FROM weights JOIN corpus USING (id) WHERE is_fitted GROUP BY ALL),
classes AS (
    SELECT label, count(*) / (FROM fitted) AS prior_share,
           coalesce((SELECT sum(w) FROM term_sums t WHERE t.label = c.label), 0) AS s
    FROM corpus c WHERE is_fitted GROUP BY label),
scores AS (
    SELECT id, label, ln(min(prior_share))
        + coalesce(sum(weight * ln((coalesce(w, 0) + 1) / (s + (SELECT count(*) FROM vocabulary)))), 0) AS score
    FROM (SELECT id, unnest((SELECT list(label) FROM classes)) AS label FROM corpus)
    JOIN classes USING (label) LEFT JOIN weights USING (id) LEFT JOIN term_sums USING (label, term)
    GROUP BY id, label)
SELECT id AS tweet_id, label, odds / sum(odds) OVER (PARTITION BY id) AS probability
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY id)) AS odds FROM scores)"""
