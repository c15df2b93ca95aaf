"""Stop word removal and lemmatization using a lexicon table."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.arrays import collect_ordered_list
from signalmill.functions.batches import in_slices, nest, unnest

MAX_BROADCAST_WORDS = 1_000_000


def lemmatize_tokens(
    documents: DataFrame,
    id_column: str,
    lexicon: DataFrame,
    stop_flag_column: str,
    max_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove stop words and lemmatize the rest, replacing ``tokens`` with ``processed_text`` and ``token_count``.

    A lexicon of up to ``max_words`` entries is sent to tasks in the UDF closure, which avoids shuffling the
    documents. A larger one is joined to the exploded tokens.
    """
    entries_df = lexicon.filter(F.col(stop_flag_column) | F.isnotnull("lemma"))
    entries_df = entries_df.select(
        "word", "lemma", F.col(stop_flag_column).alias("is_stop")
    )
    entries_table = entries_df.limit(max_words + 1).toArrow()
    if len(entries_table) <= max_words:
        lemmatized_df = documents.withColumn(
            "lemmas", _lemmatize_with_udf(F.col("tokens"), entries_table)
        )
    else:
        lemmatized_df = documents.join(
            _lemmatize_with_join(documents, id_column, entries_df), id_column, "left"
        )
    lemmas = F.coalesce("lemmas", F.array())
    output_columns = {
        "processed_text": F.array_join(lemmas, " "),
        "token_count": F.size(lemmas),
    }
    return lemmatized_df.withColumns(output_columns).drop("tokens", "lemmas")


def _lemmatize_with_udf(tokens: Column, entries_table: pa.Table) -> Column:
    words, lemmas, stop_flags = (
        column.combine_chunks() for column in entries_table.columns
    )

    def lemmatize_batch(token_lists: pa.Array) -> pa.Array:
        row_indices, flat_tokens = unnest(token_lists)
        entry_indices = pc.index_in(flat_tokens, value_set=words)
        keep_mask = pc.invert(stop_flags.take(entry_indices).fill_null(False))
        token_lemmas = pc.coalesce(lemmas.take(entry_indices), flat_tokens).filter(
            keep_mask
        )
        return nest(
            row_indices[keep_mask.to_numpy(zero_copy_only=False)],
            token_lemmas,
            len(token_lists),
        )

    return F.arrow_udf(in_slices(lemmatize_batch), "array<string>")(tokens)


def _lemmatize_with_join(
    documents: DataFrame, id_column: str, entries_df: DataFrame
) -> DataFrame:
    tokens_df = documents.select(
        id_column, F.posexplode("tokens").alias("position", "word")
    )
    filtered_df = tokens_df.join(entries_df, "word", "left").filter(
        ~F.coalesce("is_stop", F.lit(False))
    )
    return filtered_df.groupBy(id_column).agg(
        collect_ordered_list(F.coalesce("lemma", "word"), "position").alias("lemmas")
    )
