"""Tests for the corpus pipeline. All texts and credentials are synthetic."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from signalmill.llm.selection import filter_documents
from signalmill.llm.texts import document_key
from signalmill.operators.execution import materialize
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpus import LONG_TEXT, create_documents_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

ENGLISH_DOC = (1, "the weather is nothing like the thing", "en", "a", 37)
EXTRA_WHITESPACE_DOC = (2, "the  weather is nothing like the thing", None, None, None)
GERMAN_DOC = (3, "die zeitung schreibt über die geschichte", "de", "a", 40)
NULL_ID_DOC = (None, "die schöne geschichte", "de", "a", 21)
SECRET_DOC = (4, "the password: madeup123 is it", "en", "a", 29)
LONG_DOC = (5, LONG_TEXT, "en", "b", len(LONG_TEXT))
LONG_NEAR_DUPLICATE_DOC = (6, LONG_TEXT + " word", "en", "b", 0)
UNKNOWN_SCRIPT_DOC = (7, "漢字", None, "b", 2)
NULL = (8, None, "en", "b", 0)
EMPTY = (9, "", "en", "b", 0)
DIGITS = (10, "12 34", "en", "b", 5)
KNOWN_LANGUAGE_DOCS = [
    ENGLISH_DOC,
    EXTRA_WHITESPACE_DOC,
    GERMAN_DOC,
    GERMAN_DOC,
    NULL_ID_DOC,
    SECRET_DOC,
    LONG_DOC,
    LONG_NEAR_DUPLICATE_DOC,
]
ALL_DOCS = [*KNOWN_LANGUAGE_DOCS, UNKNOWN_SCRIPT_DOC, NULL, EMPTY, DIGITS]
DISTINCT_DOCS = [
    GERMAN_DOC,
    NULL_ID_DOC,
    SECRET_DOC,
    LONG_DOC,
    UNKNOWN_SCRIPT_DOC,
    NULL,
    DIGITS,
]

EXPECTED_DOCS_BY_STEP = {
    "language_id": KNOWN_LANGUAGE_DOCS,
    "exact_dedup": [*DISTINCT_DOCS, EXTRA_WHITESPACE_DOC, LONG_NEAR_DUPLICATE_DOC],
    "simhash_near_dedup": [*DISTINCT_DOCS, ENGLISH_DOC],
    "secret_scans": [
        (
            (4, "the password: [REDACTED] is it", "en", "a", 30)
            if row is SECRET_DOC
            else row
        )
        for row in ALL_DOCS
    ],
}


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[:-1], ids=list(EXPECTED_DOCS_BY_STEP)
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, stage):
    docs = create_documents_df(spark, ALL_DOCS, DOCUMENTS_SCHEMA)
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert_rows_equal(
        result,
        create_documents_df(spark, EXPECTED_DOCS_BY_STEP[name], DOCUMENTS_SCHEMA),
    )


def test_filter_shuffles_documents_once(odd_docs, as_if_large):
    decisions_df = materialize(
        odd_docs.select(document_key().alias("key"), F.isnotnull("text").alias("kept"))
    )
    filtered_df = filter_documents(odd_docs, decisions_df, max_broadcast_keys=0)
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == 2
    assert_rows_equal(
        filtered_df, {tuple(row) for row in odd_docs.collect() if row.text is not None}
    )


@pytest.mark.parametrize(("max_broadcast_keys", "shuffles"), [(10, 0), (9, 2)])
def test_filter_avoids_shuffle_when_dropped_keys_fit_broadcast_limit(
    spark, as_if_large, max_broadcast_keys, shuffles
):
    docs = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)]
    )
    decisions_df = docs.select(
        document_key().alias("key"), (F.col("doc_id") >= 10).alias("kept")
    )
    filtered_df = filter_documents(
        docs, decisions_df, max_broadcast_keys=max_broadcast_keys
    )
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == shuffles
    assert_rows_equal(filtered_df, docs.filter("doc_id >= 10"))


def test_packs_all_edge_case_documents(spark):
    sequences = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, ALL_DOCS, DOCUMENTS_SCHEMA), "unused"
    )
    assert_rows_equal(
        sequences.filter("start = 0").select("doc_id"), [row[:1] for row in ALL_DOCS]
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The first text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql(
        "SELECT * FROM VALUES (1L, string(X'61FF')), (2L, 'a\ufffd') AS docs (doc_id, text)"
    )
    sequences = corpus_pipeline.pack_sequences(
        spark, corpus_pipeline.mask_secrets(spark, docs, "unused"), "unused"
    )
    assert_rows_equal(
        *(
            sequences.filter(f"doc_id = {doc_id}").select("start", "ids_crc32")
            for doc_id in (1, 2)
        )
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, stage):
    assert (
        stage(
            spark, create_documents_df(spark, [], DOCUMENTS_SCHEMA), "unused"
        ).collect()
        == []
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = spark.createDataFrame(
        [EXTRA_WHITESPACE_DOC, UNKNOWN_SCRIPT_DOC, NULL, DIGITS], DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"),
        [EXTRA_WHITESPACE_DOC, UNKNOWN_SCRIPT_DOC],
    )


def test_sequences_decode_to_cleaned_corpus(spark, learning_dir, given_docs):
    token_ids_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, learning_dir).orderBy("start").collect():
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    redacted_doc_ids = {
        doc_id for doc_id, text in texts.items() if "[REDACTED]" in text
    }
    assert 0.8 * len(given_docs) < len(texts) < len(given_docs)
    assert len({"".join(text.split()) for text in texts.values()}) == len(texts)
    assert redacted_doc_ids and not any("AKIA" in text for text in texts.values())
    assert all(
        text == given_docs[doc_id]
        for doc_id, text in texts.items()
        if doc_id not in redacted_doc_ids
    )
