"""Filter documents using an operator's keep/drop decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.texts import document_key
from signalmill.operators.execution import materialize

# Keys are 16 bytes each, so this limits the broadcast to a few dozen megabytes.
MAX_BROADCAST_KEYS = 500_000


def filter_documents(
    docs: DataFrame,
    decisions: DataFrame,
    keep_col: str = "kept",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each key where ``keep_col`` is true.

    ``decisions`` must have one row per row of ``docs``, with its ``key`` and the boolean ``keep_col``. Text is not
    shuffled if there are no duplicates and at most ``max_broadcast_keys`` keys are dropped; otherwise it is
    shuffled once.
    """
    key_flags = decisions.groupBy("key").agg(
        F.bool_or(keep_col).alias("stays"), (F.count("*") > 1).alias("repeated")
    )
    affected_keys = materialize(key_flags.filter(F.col("repeated") | ~F.col("stays")))
    affected_count, has_duplicates = affected_keys.agg(
        F.count("*"), F.bool_or("repeated")
    ).first()
    dropped_keys = affected_keys.filter(~F.col("stays")).select("key")
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    if has_duplicates:
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    if affected_count <= max_broadcast_keys:
        dropped_keys = F.broadcast(dropped_keys)
    return keyed_docs.join(dropped_keys, "key", "left_anti").select("document.*")
