"""Independent DuckDB reference SQL for the knowledge base queries."""

from signalmill.plans.text_sql import extract_raw_words, build_tfidf_ctes

KEYWORD_HITS = f"""
WITH corpus AS MATERIALIZED (
    SELECT row_number() OVER () AS id, own_id, is_fitted, {extract_raw_words("text")} AS words FROM (
        SELECT doc_id AS own_id, true AS is_fitted, text FROM documents WHERE text IS NOT NULL
        UNION ALL SELECT item_id, false, text FROM benchmark)), {build_tfidf_ctes(5_000, stop_words=False)},
named AS (SELECT own_id, is_fitted, term_index, weight FROM weights JOIN corpus USING (id))
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, doc_id))::INT AS hit_rank,
    doc_id, similarity
FROM (SELECT q.own_id AS item_id, d.own_id AS doc_id, sum(q.weight * d.weight) AS similarity
      FROM named q JOIN named d USING (term_index) WHERE d.is_fitted AND NOT q.is_fitted GROUP BY ALL)
QUALIFY hit_rank <= 5"""
