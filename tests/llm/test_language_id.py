import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from signalmill.llm import queries
from signalmill.llm.language_id import identify_language, train_language_model
from tests.compare import collect_column
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df

LABELS_SCHEMA = "lang string, text string"

# Synthetic training sentences.
TRAINING_ROWS = [
    ("en", "The weather is nothing like the thing they were thinking of. Hotel"),
    (
        "de",
        "Die Zeitung schreibt über die schöne Geschichte, und zwar täglich! Hotel im",
    ),
]
IGNORED_TRAINING_ROWS = [
    TRAINING_ROWS[0],
    (None, "unlabelled"),
    ("fr", None),
    ("es", ""),
    ("und", "unknown"),
]


def extract_ngrams(word: str, size: int) -> list[str]:
    ngrams = (
        f" {word} "[start : start + size] for start in range(len(word) + 3 - size)
    )
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def reference_prediction(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, training_text in TRAINING_ROWS:
        for size in range(4):
            counts[lang, size].update(
                feature
                for word in words(training_text)
                for feature in extract_ngrams(word, size)
            )
    scores = dict.fromkeys(sorted(lang for lang, _ in TRAINING_ROWS), 0.0)
    for word, word_count in Counter(words(text)).items():
        for size in (0, 3, 2, 1):
            known_features = [
                feature
                for feature in extract_ngrams(word, size)
                if any(counts[lang, size][feature] for lang in scores)
            ]
            for lang in scores:
                frequencies = [
                    counts[lang, size][feature] / counts[lang, size].total() or 1e-4
                    for feature in known_features
                ]
                scores[lang] += word_count * sum(
                    math.log(frequency) / len(known_features)
                    for frequency in frequencies
                )
            if known_features:
                break
    best_lang = max(scores, key=scores.get)
    return (
        (
            best_lang,
            1 / sum(math.exp(score - scores[best_lang]) for score in scores.values()),
        )
        if words(text)
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(
            spark, TRAINING_ROWS + IGNORED_TRAINING_ROWS, LABELS_SCHEMA
        ),
        longest_ngram=3,
        min_share=1e-3,
    )


def test_ngram_backoff_scores_match_reference(spark, model):
    texts = [
        "THE thing",
        "schön",
        "nothingness",
        "zz",
        "w",
        "die the the",
        "Über-Zeitungen, 42 things",
        "12 + 3",
        "漢字",
    ]
    texts += [text for _, text in EDGE_CASE_DOCS if text is None or text.isascii()]
    actual = collect_column(
        create_documents_df(spark, list(enumerate(texts))),
        identify_language(F.col("text"), model),
    )
    expected = [reference_prediction(text) for text in texts]
    assert [row.lang for row in actual] == [lang for lang, _ in expected]
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-5
    )
    assert [row.lang for row in actual[:4]] == ["en", "de", "en", "de"]
    assert actual[7:9] == [("und", 0.0), ("de", 0.5)]


def test_language_is_undetermined_without_training_labels(
    spark, odd_docs, no_docs, model
):
    empty_model = train_language_model(create_documents_df(spark, [], LABELS_SCHEMA))
    assert set(
        collect_column(odd_docs, identify_language(F.col("text"), empty_model))
    ) == {("und", 0.0)}
    assert collect_column(no_docs, identify_language(F.col("text"), model)) == []


def test_only_frequent_languages_are_downsampled(spark):
    text_expr = "translate(string(id), '0123456789', 'abcdefghij') AS text"
    labeled_df = spark.range(3020).selectExpr(
        "if(id < 20, 'rare', 'hot') AS lang", text_expr
    )
    model = train_language_model(labeled_df, docs_per_language=100)
    vocab_sizes = dict(model.filter("size = 0").groupBy("lang").count().collect())
    assert vocab_sizes["rare"] == 20 and 60 < vocab_sizes["hot"] < 140


def test_predicts_held_out_languages_without_label_leakage(
    spark, learning_dir, tmp_path
):
    docs = spark.read.parquet(f"{learning_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    # Deliberately corrupt the held-out labels to detect leakage into training.
    corrupted_df = docs.withColumn(
        "lang", F.when(is_held_out, "leak").otherwise(F.col("lang"))
    )
    corrupted_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.document_languages(spark, str(tmp_path))
    rows = predictions_df.join(
        docs.withColumn("hidden", is_held_out), "doc_id"
    ).collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == row.hidden and row.lang_pred != "leak" and 0 <= row.score <= 1
        for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.98
