"""DuckDB SQL fragments for text processing, shared by the expected-result queries of several domains."""

import sys
import unicodedata

# ASCII and Unicode whitespace, for use inside a regex character class.
ASCII_SPACE = r"\t-\r "
UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _build_ascii_map() -> str:
    """Build a SQL map from non-ASCII characters to the ASCII part of their NFKD decomposition, if any."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(128, sys.maxunicode + 1))
    )
    ascii_forms = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in decomposable
    }
    return (
        "MAP {"
        + ", ".join(
            f"{quote_literal(char)}: {quote_literal(form)}"
            for char, form in ascii_forms.items()
            if form
        )
        + "}"
    )


_ASCII_MAP = _build_ascii_map()


def fold_to_ascii(text: str) -> str:
    """Build a SQL expression that applies NFKD normalization and drops non-ASCII characters."""
    return rf"""list_reduce(
        list_prepend({text}, list_distinct(regexp_extract_all({text}, '[^\x00-\x7f]'))),
        lambda so_far, one: replace(so_far, one, coalesce({_ASCII_MAP}[one], '')))"""


def remove_urls(text: str) -> str:
    return f"regexp_replace({text}, 'http[^{ASCII_SPACE}]+|www.[^{ASCII_SPACE}]+', '', 'g')"


def lemmatize(documents: str, max_token_length: int, stop_flag: str) -> str:
    """Build a query that lemmatizes an (id, tokens) relation into (id, processed_text, token_count)."""
    return f"""
    SELECT id, coalesce(string_agg(base, ' ' ORDER BY place), '') AS processed_text, count(base)::INT AS token_count
    FROM {documents} LEFT JOIN (
        SELECT id, place, coalesce(lemma, word) AS base
        FROM (SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM {documents})
        LEFT JOIN lexicon USING (word)
        WHERE regexp_full_match(word, '[a-z]{{3,{max_token_length}}}') AND {stop_flag} IS NOT TRUE
    ) USING (id)
    GROUP BY id"""


def extract_raw_words(text: str) -> str:
    return rf"regexp_extract_all(lower({fold_to_ascii(text)}), '\b[a-z]{{3,}}\b')"


def build_tfidf_ctes(max_terms: int, stop_words: bool = True) -> str:
    """Build the ``vocabulary`` and ``weights`` CTEs from ``corpus`` (id, is_fitted, words)."""
    stop_word_filter = (
        "WHERE word NOT IN (SELECT word FROM lexicon WHERE stop_tfidf)"
        if stop_words
        else ""
    )
    return f"""
    single_words AS (
        SELECT * FROM (
            SELECT id, is_fitted, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM corpus
        ) {stop_word_filter}),
    frequencies AS (
        SELECT id, is_fitted, term, count(*)::INT AS tf FROM (
            SELECT id, is_fitted, word AS term FROM single_words
            UNION ALL
            SELECT id, is_fitted, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY place) FROM single_words)
        WHERE term IS NOT NULL GROUP BY ALL),
    fitted AS (SELECT count(*) AS n FROM corpus WHERE is_fitted),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, term_count,
               ln((1 + (FROM fitted)) / (1 + doc_freq)) + 1 AS idf
        FROM (SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS term_count
              FROM frequencies WHERE is_fitted GROUP BY term
              HAVING doc_freq >= 2 AND 100 * doc_freq <= 85 * (FROM fitted)
              ORDER BY term_count DESC, term LIMIT {max_terms})),
    weights AS (
        SELECT id, term, term_index, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
        FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM frequencies JOIN vocabulary USING (term)))"""
