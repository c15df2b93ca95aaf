"""Vocabulary, TF-IDF weights, keywords and term reports for processed articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import rank_key
from signalmill.operators.execution import (
    materialize,
    create_small_dataframe,
    union_all,
)
from signalmill.operators.ordering import top_k
from signalmill.operators.tfidf import (
    TermSettings,
    Vocabulary,
    top_weighted_terms,
    collect_stop_words,
)
from signalmill.plans.news.preprocess import PROCESSED
from signalmill.sources.store import Store

VOCABULARY = "news/vocabulary"

MAX_TERMS = 50_000
KEYWORDS_PER_ARTICLE = 20
TERMS_PER_CLASS = 30
RAREST_TERMS = 50


def article_term_settings(lexicon: DataFrame, **limits: float) -> TermSettings:
    """Build term settings for processed text, which is already lowercase ASCII."""
    return TermSettings(
        stop_words=collect_stop_words(lexicon),
        word_pattern="[a-z]{3,}",
        fold=False,
        **limits,
    )


def build_vocabulary(
    store: Store,
    lexicon: DataFrame,
    max_terms: int = MAX_TERMS,
    min_documents: int = TermSettings.min_documents,
    max_document_share: float = TermSettings.max_document_share,
) -> DataFrame:
    """Fit the vocabulary on all processed articles, and save it with its settings."""
    settings = article_term_settings(
        lexicon,
        max_terms=max_terms,
        min_documents=min_documents,
        max_document_share=max_document_share,
    )
    with store.publish(VOCABULARY) as output_dir:
        Vocabulary.fit(store.read(PROCESSED), "processed_text", settings).save(
            output_dir
        )
    return Vocabulary.saved_terms(output_dir)


def load_vocabulary(store: Store) -> Vocabulary:
    return Vocabulary.load(store.latest(VOCABULARY))


def article_weights(store: Store) -> DataFrame:
    """Return TF-IDF weights, with one row per vocabulary term in each processed article."""
    return store.read(PROCESSED).select(
        "article_id", F.inline(load_vocabulary(store).weights("processed_text"))
    )


def article_keywords(store: Store, count: int = KEYWORDS_PER_ARTICLE) -> DataFrame:
    """Return each processed article's top terms by TF-IDF weight, ranked within the row without a shuffle."""
    keywords = top_weighted_terms(
        load_vocabulary(store).weights("processed_text"), count
    )
    exploded = store.read(PROCESSED).select(
        "article_id", F.posexplode(keywords).alias("position", "keyword")
    )
    return exploded.select(
        "article_id",
        (F.col("position") + 1).alias("term_rank"),
        "keyword.term",
        "keyword.weight",
    )


def term_report(documents: DataFrame, settings: TermSettings) -> DataFrame:
    """Return the top terms per label, the highest-IDF terms and vocabulary statistics for (label, text) documents."""
    spark = documents.sparkSession
    vocabulary = Vocabulary.fit(documents, "text", settings)
    class_counts = materialize(documents.groupBy("label").count())
    totals = documents.select("label", F.inline(vocabulary.weights("text"))).groupBy(
        "label", "term"
    )
    totals = totals.agg(F.sum("weight").alias("total")).join(class_counts, "label")
    term_scores = totals.select(
        F.lit("class_term").alias("section"),
        "label",
        F.col("term").alias("item"),
        (F.col("total") / F.col("count")).alias("score"),
    )
    idf_scores = (
        vocabulary.table(spark)
        .select(F.lit("top_idf"), F.lit(""), "term", "idf")
        .toDF(*term_scores.columns)
    )
    order_by = [rank_key("score", 9).desc(), "item"]
    ngram_lengths = [
        term.count(" ") + 1 for term in vocabulary.terms["term"].to_pylist()
    ]
    sizes = {
        "documents": vocabulary.document_count,
        "classes": class_counts.count(),
        "vocabulary": len(vocabulary),
        "unigrams": ngram_lengths.count(1),
        "bigrams": ngram_lengths.count(2),
    }
    size_records = (
        {"section": "size", "label": "", "item_rank": rank, "item": item, "score": size}
        for rank, (item, size) in enumerate(sizes.items(), start=1)
    )
    return union_all(
        [
            create_small_dataframe(
                spark,
                size_records,
                "section string, label string, item_rank int, item string, score double",
            ),
            top_k(term_scores, ["label"], order_by, TERMS_PER_CLASS, "item_rank"),
            top_k(idf_scores, [], order_by, RAREST_TERMS, "item_rank"),
        ]
    )
