"""Language identification using word frequencies, with backoff to progressively shorter character n-grams.

Implements the HeLI method (Jauhiainen et al., 2016). A word is a lowercased sequence of letters and combining
marks. A model is a table of ``lang``, ``size`` (0 for a whole word, otherwise the n-gram length), ``feature`` and
``weight``: the feature's log frequency in that language, relative to the baseline for unseen features.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import unnest
from signalmill.llm.texts import (
    char_ngrams,
    split_at_offsets,
    slice_document_batches,
    map_texts,
    cache_per_worker,
    utf8_bytes,
)
from signalmill.operators.execution import (
    collect_bounded,
    materialize,
    create_small_dataframe,
)

UNDETERMINED = "und"

MAX_LANGUAGES = 1000

# Every worker holds one weight per (feature, language) pair in memory.
MAX_MODEL_WEIGHTS = 50_000_000

# A feature unseen in a language is treated as this many times rarer than the model's minimum frequency.
UNSEEN_PENALTY_FACTOR = 10

_WORD = 0
_HASH_RANGE = 1 << 53


def train_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 2000,
    longest_ngram: int = 5,
    min_share: float = 2e-6,
) -> DataFrame:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null or ``lang`` is 'und'.

    Languages with more than ``docs_per_language`` rows are deterministically downsampled to about that many
    whole texts. A feature must account for at least ``min_share`` of the occurrences in its (language, size)
    group, so each group has at most ``1 / min_share`` features. Duplicate texts count once, empty input
    produces an empty model, and other columns are ignored.
    """
    docs_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    sample_df = _sample_per_language(
        docs_df.filter(F.col("lang") != UNDETERMINED), docs_per_language
    ).dropna()
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    padded_word = F.concat(F.lit(" "), "word", F.lit(" "))
    features_by_size = F.array(
        F.array("word"),
        *(char_ngrams(padded_word, n) for n in range(1, longest_ngram + 1)),
    )
    feature_counts_df = materialize(
        word_counts_df.select(
            "lang", "count", F.posexplode(features_by_size).alias("size", "features")
        )
        .select("lang", "count", "size", F.explode("features").alias("feature"))
        .filter(F.col("feature") != " ")
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = feature_counts_df.groupBy("lang", "size").agg(
        F.sum("count").alias("total")
    )
    share = F.col("count") / F.col("total")
    frequent_df = feature_counts_df.join(
        F.broadcast(totals_df), ["lang", "size"]
    ).filter(share >= min_share)
    weight = F.log(share * UNSEEN_PENALTY_FACTOR / min_share)
    return materialize(
        frequent_df.select("lang", "size", "feature", weight.alias("weight"))
    )


def identify_language(text: Column, model_df: DataFrame) -> Column:
    """Return a struct of the most likely ``lang`` for the whole text and its ``score``, a probability from 0 to 1.

    Words in any language's vocabulary use their own weights. Out-of-vocabulary words use the mean weight of
    their longest n-grams found in the model. Ties go to the language that sorts first; a text in an unknown
    script scores 1 / number of languages. The result is 'und' with score 0 if the text is null or has no
    letters, or if the model is empty. Each row is classified independently of other rows and columns.
    """
    features, languages = model_df.agg(
        F.count_distinct("size", "feature"), F.count_distinct("lang")
    ).first()
    if features * languages > MAX_MODEL_WEIGHTS:
        raise ValueError(
            f"{features} features of {languages} languages are too many; train with a larger min_share"
        )
    model_table = model_df.select("lang", "size", "feature", "weight").toArrow()
    get_scorer = cache_per_worker(
        model_df.sparkSession, lambda: BackoffScorer(model_table)
    )
    return map_texts(
        text,
        lambda texts: get_scorer().predict(texts),
        "struct<lang: string, score: double>",
    )


class BackoffScorer:
    """Language scorer that stores the model as one language-by-feature weight matrix per feature size."""

    def __init__(self, model: pa.Table):
        self._languages = pc.unique(model["lang"]).sort().cast(pa.string())
        self._features, self._weights = {}, {}
        for size in {_WORD, *pc.unique(model["size"]).to_pylist()}:
            rows = model.filter(pc.field("size") == size)
            features = (
                rows["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
            )
            weights = np.zeros(
                (len(self._languages), len(features.dictionary)), np.float32
            )
            lang_idx = pc.index_in(rows["lang"], value_set=self._languages).to_numpy()
            weights[lang_idx, features.indices.to_numpy()] = rows["weight"].to_numpy()
            self._features[size], self._weights[size] = features.dictionary, weights

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        text_idx, tokens = _tokenize(texts)
        token_idx, words = _extract_words(tokens.dictionary)
        token_codes = tokens.indices.to_numpy()
        token_count = len(tokens.dictionary)
        token_scores = _sum_columns_by_group(
            self._word_scores(words), np.arange(len(words)), token_idx, token_count
        )
        scores = _sum_columns_by_group(token_scores, token_codes, text_idx, len(texts))
        has_word = np.bincount(token_idx, minlength=token_count) > 0
        valid_idx = (
            np.unique(text_idx[has_word[token_codes]]) if len(self._languages) else []
        )
        best_lang_idx = np.full(len(texts), len(self._languages))
        probability = np.zeros(len(texts))
        if len(valid_idx):
            best_lang_idx[valid_idx] = scores[:, valid_idx].argmax(axis=0)
            probability[valid_idx] = 1 / np.exp(
                scores[:, valid_idx] - scores[:, valid_idx].max(axis=0)
            ).sum(axis=0)
        labels = pa.concat_arrays([self._languages, pa.array([UNDETERMINED])])
        return pa.StructArray.from_arrays(
            [labels.take(best_lang_idx), pa.array(probability)], ["lang", "score"]
        )

    def _word_scores(self, words: pa.StringArray) -> np.ndarray:
        scores = np.zeros((len(self._languages), len(words)))
        oov_idx = np.arange(len(words))
        for size in [_WORD, *sorted(self._features.keys() - {_WORD}, reverse=True)]:
            word_idx, features = _features(words.take(oov_idx), size)
            columns = (
                pc.index_in(features, value_set=self._features[size])
                .fill_null(-1)
                .to_numpy()
            )
            word_idx = word_idx[columns >= 0]
            columns = columns[columns >= 0]
            hits = np.bincount(word_idx, minlength=len(oov_idx))
            scores[:, oov_idx] = _sum_columns_by_group(
                self._weights[size], columns, word_idx, len(oov_idx)
            ) / np.maximum(hits, 1)
            oov_idx = oov_idx[hits == 0]
        return scores


def _sample_per_language(df: DataFrame, docs_per_language: int) -> DataFrame:
    doc_counts = collect_bounded(df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    fractions = (
        {"lang": lang, "share": docs_per_language / count} for lang, count in doc_counts
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE < F.col(
        "share"
    )
    joined_df = df.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, fractions, "lang string, share double"
            )
        ),
        "lang",
    )
    return joined_df.filter(is_sampled).drop("share").distinct()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_document_batches(batches):
        for lang in pc.unique(batch["lang"]):
            _, tokens = _tokenize(batch["text"].filter(pc.equal(batch["lang"], lang)))
            token_idx, words = _extract_words(tokens.dictionary)
            counts = np.bincount(tokens.indices.to_numpy())[token_idx]
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}
            )


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on whitespace into (text indices, tokens), dictionary-encoded so each distinct token is processed once."""
    text_idx, tokens = unnest(pc.ascii_split_whitespace(texts))
    return text_idx, tokens.dictionary_encode()


def _extract_words(tokens: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    token_idx, words = unnest(
        pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    )
    has_letter = pc.match_substring_regex(words, r"\pL")
    return token_idx[has_letter.to_numpy(zero_copy_only=False)], words.filter(
        has_letter
    )


def _features(words: pa.StringArray, size: int) -> tuple[np.ndarray, pa.StringArray]:
    """Return (word indices, features), where features are whole words or n-grams of the space-padded words."""
    if size == _WORD or not len(words):
        return np.arange(len(words)), words
    # N-grams that cross a word boundary contain two consecutive spaces, so they never match a model feature.
    data, offsets = utf8_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
    ngram_boundaries = [
        char_offsets[shift::size] for shift in range(min(size, len(char_offsets)))
    ]
    word_idx = np.concatenate(
        [byte_to_word[boundaries[:-1]] for boundaries in ngram_boundaries]
    )
    return word_idx, pa.concat_arrays(
        [split_at_offsets(data, boundaries) for boundaries in ngram_boundaries]
    )


def _sum_columns_by_group(
    matrix: np.ndarray, columns: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the selected matrix columns within each group."""
    sums = [np.bincount(groups, row[columns], group_count) for row in matrix]
    return np.reshape(sums, (len(matrix), group_count))
