"""TF-IDF over unigrams and bigrams, with sublinear term frequency, smoothed IDF and L2 normalization.

Fitting is a single aggregation by term, optionally preceded by a pass that prunes rare terms from a large
corpus. The vocabulary size is bounded, so it is shipped to the tasks and documents are vectorized without
a shuffle, in both batch and streaming jobs. MLlib's built-in IDF uses different smoothing and does not
support sublinear term frequency.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.arrays import ngrams
from signalmill.functions.batches import in_slices, nest, unnest
from signalmill.functions.numbers import rank_key
from signalmill.functions.text import ascii_fold
from signalmill.operators.execution import collect_bounded
from signalmill.sources.location import Location

MAX_STOP_WORDS = 100_000

# Hash buckets per vocabulary entry. With far more buckets than entries, most buckets contain only rare terms.
_BUCKETS_PER_TERM = 50

_TERMS_SCHEMA = (
    "term string, term_index int, doc_freq bigint, term_count bigint, idf double"
)
_WEIGHTS_TYPE = "array<struct<term:string,term_index:int,tf:int,weight:double>>"


@dataclass(frozen=True)
class TermSettings:
    """Tokenization and vocabulary selection settings. ``fold`` can be disabled for already normalized text."""

    max_terms: int = 5_000
    min_documents: int = 2
    max_document_share: float = 0.85
    longest_ngram: int = 2
    stop_words: Sequence[str] = ()
    word_pattern: str = r"\b[a-z]{3,}+\b"
    fold: bool = True

    def words(self, text: Column) -> Column:
        return F.regexp_extract_all(
            F.lower(ascii_fold(text)) if self.fold else text,
            F.lit(self.word_pattern),
            0,
        )

    def terms(self, text: Column) -> Column:
        """Return all term occurrences in a text. Stop words are removed before n-grams are built."""
        words = self.words(text)
        if self.stop_words:
            words = F.filter(words, lambda word: ~word.isin(*self.stop_words))
        return ngrams(words, self.longest_ngram)


def collect_stop_words(lexicon: DataFrame, limit: int = MAX_STOP_WORDS) -> list[str]:
    """Collect the lexicon's TF-IDF stop words. Their number is limited because they ship with the vocabulary."""
    stop_word_rows = collect_bounded(
        lexicon.filter("stop_tfidf").select("word"), limit, "stop words"
    )
    return sorted(row.word for row in stop_word_rows)


@dataclass(frozen=True)
class Vocabulary:
    """The fitted terms in code-point order, with their frequencies and IDF."""

    settings: TermSettings
    document_count: int
    terms: pa.Table

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str,
        settings: TermSettings,
        prune: bool = False,
    ) -> "Vocabulary":
        """Fit a vocabulary of the most frequent terms within the document frequency bounds.

        With ``prune``, an extra pass first filters out rare terms so that no task holds or shuffles them.
        Pruning does not change the result and is best suited to a large, materialized corpus.
        """
        document_count = documents.count()
        max_doc_freq = int(Decimal(str(settings.max_document_share)) * document_count)
        tokenized = documents.select(settings.terms(F.col(text)).alias("terms"))
        select_terms = _frequent_terms_with_pruning if prune else _frequent_terms
        top_terms = select_terms(tokenized, settings, max_doc_freq).sort_by("term")
        idf = np.log((1 + document_count) / (1 + top_terms["doc_freq"].to_numpy())) + 1
        indexed = top_terms.add_column(
            1, "term_index", pa.array(np.arange(len(top_terms), dtype=np.int32))
        )
        return cls(
            settings, document_count, indexed.append_column("idf", pa.array(idf))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms, _TERMS_SCHEMA)

    def weights(self, text: str) -> Column:
        """Return an array of (term, term_index, tf, weight) for the vocabulary terms in a text."""
        vocabulary_terms = self.terms["term"].combine_chunks()
        compute_weights = self._weigher()

        def term_weights(word_lists: pa.Array) -> pa.Array:
            cells = compute_weights(word_lists)
            fields = [
                vocabulary_terms.take(cells.indices),
                cells.indices,
                cells.counts,
                cells.weights,
            ]
            entries = pa.StructArray.from_arrays(
                fields, ["term", "term_index", "tf", "weight"]
            )
            return nest(cells.rows, entries, len(word_lists))

        return F.arrow_udf(in_slices(term_weights), _WEIGHTS_TYPE)(
            self.settings.words(F.col(text))
        )

    def vector(self, text: str) -> Column:
        """Return a text's TF-IDF weights as a sparse MLlib vector."""
        size = max(len(self), 1)
        compute_weights = self._weigher()

        def term_vectors(word_lists: pa.Array) -> pa.Array:
            cells = compute_weights(word_lists)
            count = len(word_lists)
            fields = {
                "type": np.zeros(count, np.int8),
                "size": np.full(count, size, np.int32),
                "indices": nest(cells.rows, cells.indices, count),
                "values": nest(cells.rows, cells.weights, count),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return F.arrow_udf(in_slices(term_vectors), VectorUDT())(
            self.settings.words(F.col(text))
        )

    def save(self, folder: Location) -> None:
        self.table(folder.spark).coalesce(1).write.parquet((folder / "terms").path)
        metadata = {
            "settings": asdict(self.settings),
            "document_count": self.document_count,
        }
        (folder / "vocabulary.json").write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: Location) -> "Vocabulary":
        metadata = json.loads(
            (folder / "vocabulary.json").require("Saved vocabulary").read_text()
        )
        terms = cls.saved_terms(folder).toArrow().sort_by("term_index")
        return cls(
            TermSettings(**metadata["settings"]), metadata["document_count"], terms
        )

    @staticmethod
    def saved_terms(folder: Location) -> DataFrame:
        return folder.spark.read.schema(_TERMS_SCHEMA).parquet((folder / "terms").path)

    def _weigher(self) -> Callable[[pa.Array], "_Cells"]:
        return partial(
            _compute_tfidf_weights,
            self.settings,
            self.terms["term"].combine_chunks(),
            self.terms["idf"].to_numpy(),
        )


def top_weighted_terms(weights: Column, count: int) -> Column:
    """Return the top ``count`` entries of a weights array by descending weight, breaking ties by term."""
    keyed = F.transform(
        weights,
        lambda entry: F.struct(-rank_key(entry["weight"], 9), entry.alias("entry")),
    )
    return F.slice(F.sort_array(keyed), 1, count)["entry"]


def _frequent_terms(
    listed: DataFrame,
    settings: TermSettings,
    most_documents: int,
    buckets: DataFrame | None = None,
) -> pa.Table:
    """Return the most frequent eligible terms and their counts, optionally restricted to the given ``buckets``."""
    # Explode distinct terms followed by all occurrences to get document frequency and term count in one pass.
    listed = listed.withColumn("distinct", F.array_distinct("terms")).withColumn(
        "kinds", F.size("distinct")
    )
    entries = listed.select(
        "kinds", F.posexplode(F.concat("distinct", "terms")).alias("position", "term")
    )
    if buckets is not None:
        entries = entries.join(
            F.broadcast(buckets),
            _term_hash_bucket(settings) == F.col("bucket"),
            "left_semi",
        )
    is_distinct_entry = F.col("position") < F.col("kinds")
    return (
        entries.groupBy("term")
        .agg(
            F.count_if(is_distinct_entry).alias("doc_freq"),
            F.count_if(~is_distinct_entry).alias("term_count"),
        )
        .filter(F.col("doc_freq").between(settings.min_documents, most_documents))
        .orderBy(F.desc("term_count"), "term")
        .limit(settings.max_terms)
        .toArrow()
    )


def _frequent_terms_with_pruning(
    listed: DataFrame, settings: TermSettings, most_documents: int
) -> pa.Table:
    """Return the same result as ``_frequent_terms``, counting only terms in the highest-count hash buckets.

    A bucket's total is an upper bound on the count of any term in it. The result is therefore exact once every
    bucket whose total reaches the lowest selected term count has been included. If the first pass misses any
    such buckets, the second cannot, because adding terms only raises that cutoff.
    """
    # explode_outer avoids an inferred non-empty filter that would make Spark recompute each term array.
    occurrences = listed.select(F.explode_outer("terms").alias("term"))
    bucket_totals = (
        occurrences.groupBy(_term_hash_bucket(settings).alias("bucket"))
        .count()
        .toArrow()
    )
    bucket_totals = bucket_totals.sort_by([("count", "descending")])
    bucket_count = 2 * settings.max_terms
    while True:
        buckets = listed.sparkSession.createDataFrame(
            bucket_totals[:bucket_count].select(["bucket"])
        )
        top_terms = _frequent_terms(listed, settings, most_documents, buckets)
        is_full = 0 < len(top_terms) == settings.max_terms
        min_term_count = (
            pc.min(top_terms["term_count"]).as_py()
            if is_full
            else settings.min_documents
        )
        required_bucket_count = np.count_nonzero(
            bucket_totals["count"].to_numpy() >= min_term_count
        )
        if required_bucket_count <= bucket_count:
            return top_terms
        bucket_count = required_bucket_count


def _term_hash_bucket(settings: TermSettings) -> Column:
    return F.pmod(F.hash("term"), F.lit(_BUCKETS_PER_TERM * max(settings.max_terms, 1)))


class _Cells(NamedTuple):
    """A batch's sparse document-term matrix in coordinate (COO) format, sorted by row and then by term index."""

    rows: np.ndarray
    indices: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


def _extract_batch_terms(
    settings: TermSettings, word_lists: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Compute ``TermSettings.terms`` for an Arrow batch, so that only unigrams are serialized to Python."""
    rows, words = unnest(word_lists)
    keep_mask = pc.invert(pc.is_in(words, pa.array(settings.stop_words, words.type)))
    rows, words = rows[keep_mask.to_numpy(zero_copy_only=False)], words.filter(
        keep_mask
    )
    all_rows, all_terms = [rows], [words]
    for max_offset in range(1, settings.longest_ngram):
        starts = np.flatnonzero(rows[max_offset:] == rows[:-max_offset])
        ngram_words = [words.take(starts + offset) for offset in range(max_offset + 1)]
        all_rows.append(rows[starts])
        all_terms.append(
            pc.binary_join_element_wise(*ngram_words, pa.scalar(" ", words.type))
        )
    return np.concatenate(all_rows), pa.concat_arrays(all_terms)


def _compute_tfidf_weights(
    settings: TermSettings, known: pa.Array, idf: np.ndarray, word_lists: pa.Array
) -> _Cells:
    rows, terms = _extract_batch_terms(settings, word_lists)
    indices = pc.index_in(terms, value_set=known).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (rows << 32 | indices)[indices >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    indices = packed_keys.astype(np.int32)
    raw_weights = (1 + np.log(counts)) * idf[indices]
    norms = np.sqrt(np.bincount(rows, raw_weights * raw_weights))
    return _Cells(rows, indices, counts.astype(np.int32), raw_weights / norms[rows])
