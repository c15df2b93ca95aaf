from math import hypot, log

import pytest
from pyspark.sql import functions as F

from signalmill.operators.execution import create_small_dataframe
from signalmill.operators.lexicon import MAX_BROADCAST_WORDS, lemmatize_tokens
from signalmill.operators.tfidf import TermSettings, Vocabulary
from tests.compare import assert_rows_equal, collect_column, get_executed_plan

TEXTS = [
    "Red the fox, red fox ever",
    "red FOX ever",
    "ever dog",
    "dog ever b2b",
    "ever red",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    documents = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    return Vocabulary.fit(
        documents, "text", TermSettings(max_terms=4, stop_words=["the"])
    )


@pytest.mark.parametrize(
    "max_words", [MAX_BROADCAST_WORDS, 1], ids=["shipped", "joined"]
)
def test_removes_stop_words_then_lemmatizes_once(spark, max_words):
    entries = [
        ("mice", "mouse", False),
        ("mouse", "rodent", False),
        ("was", "be", True),
        ("thes", "the", False),
    ]
    lexicon = spark.createDataFrame(
        [*entries, ("the", None, True)], "word string, lemma string, stop boolean"
    )
    tokens = [
        (1, ["the", "mice", "was", "new", "thes"]),
        (2, ["the"]),
        (3, []),
        (4, None),
    ]
    lemmatized_df = lemmatize_tokens(
        spark.createDataFrame(tokens, ["id", "tokens"]),
        "id",
        lexicon,
        "stop",
        max_words,
    )
    assert_rows_equal(
        lemmatized_df, [(1, "mouse new the", 3), (2, "", 0), (3, "", 0), (4, "", 0)]
    )


def test_vocabulary_keeps_top_terms_within_document_frequency_bounds(spark, vocabulary):
    rare_idf = log(6 / 3) + 1
    common_idf = log(6 / 4) + 1
    expected = [
        ("dog", 0, 2, 2, rare_idf),
        ("fox", 1, 2, 3, rare_idf),
        ("red", 2, 3, 4, common_idf),
        ("red fox", 3, 2, 3, rare_idf),
    ]
    assert_rows_equal(vocabulary.table(spark), expected)


def test_loaded_vocabulary_computes_tfidf_for_unseen_texts_without_shuffle(
    spark, store, vocabulary
):
    vocabulary.save(store.root / "vocabulary")
    loaded = Vocabulary.load(store.root / "vocabulary")
    texts = [(1, "dog red cat dog"), (2, "red"), (3, "fox"), (4, "cat"), (5, None)]
    unseen_df = spark.createDataFrame(texts, ["id", "text"])
    dog_weight = (1 + log(2)) * (log(6 / 3) + 1)
    red_weight = log(6 / 4) + 1
    dog_weight, red_weight = dog_weight / hypot(
        dog_weight, red_weight
    ), red_weight / hypot(dog_weight, red_weight)

    weights = unseen_df.coalesce(1).select("id", F.inline(loaded.weights("text")))

    assert_rows_equal(
        weights,
        [
            (1, "dog", 0, 2, dog_weight),
            (1, "red", 2, 1, red_weight),
            (2, "red", 2, 1, 1.0),
            (3, "fox", 1, 1, 1.0),
        ],
    )
    assert "Exchange" not in get_executed_plan(weights)
    vectors = [
        list(vector.toArray())
        for vector in collect_column(unseen_df, loaded.vector("text"))
    ]
    assert vectors == [
        pytest.approx([dog_weight, 0, red_weight, 0]),
        [0, 0, 1, 0],
        [0, 1, 0, 0],
        [0] * 4,
        [0] * 4,
    ]


def test_empty_vocabulary_returns_no_weights(spark):
    documents = spark.createDataFrame([("only once",)], ["text"])
    assert collect_column(
        documents, Vocabulary.fit(documents, "text", TermSettings()).weights("text")
    ) == [[]]


EDGE_CASE_TEXTS = [None, "", " ", "42", "caf\u00e9 cafe", *TEXTS, *TEXTS]
TIED_TEXTS = [
    f"{letter * 3} {letter * 4}" for letter in "abcdefghijklmnopqrstuvwxyz"
] * 2
# The most frequent terms all fall outside the document frequency bounds (too many documents, or only one).
MANY_TERM_TEXTS = [
    f"one two three four five six {text}" for text in (*TEXTS, "solo act " * 50)
]


@pytest.mark.parametrize(
    ("texts", "max_terms"),
    [
        (EDGE_CASE_TEXTS, 3),
        (EDGE_CASE_TEXTS, 100),
        (TIED_TEXTS, 4),
        (MANY_TERM_TEXTS, 2),
        ([None, ""], 4),
        ([], 4),
    ],
    ids=["odd", "room to spare", "tied", "crowded", "no terms", "no documents"],
)
def test_prefiltering_does_not_change_vocabulary(spark, texts, max_terms):
    documents = create_small_dataframe(
        spark, ({"text": text} for text in texts), "text string"
    )
    settings = TermSettings(max_terms=max_terms, stop_words=["the"])
    prefiltered, baseline = (
        Vocabulary.fit(documents, "text", settings, prefilter)
        for prefilter in (True, False)
    )
    assert prefiltered == baseline
