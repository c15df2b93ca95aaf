"""Incremental exact deduplication against a persistent index of text digests."""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.texts import document_key, select_id_and_text
from signalmill.operators.execution import materialize
from signalmill.operators.joins import hot_key_join
from signalmill.sources.location import Location

_SETTINGS_FILE = "_index.json"
_STARTED_MARKER = "_STARTED"
_COMPLETE = "_COMPLETE"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """A Parquet table at ``path`` with one row per distinct text, bucketed and sorted by digest.

    Only incoming digests are shuffled, to match the existing buckets. Each append writes a partition that
    becomes visible once its completion marker exists, so an interrupted write leaves the index unchanged.
    Only the directory needs to persist, as any session can re-register the table. Concurrent writers are
    not supported.

    ``buckets`` is fixed when the index is created and defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._root = Location(spark, path)
        settings_file = self._root / _SETTINGS_FILE
        if not settings_file.exists():
            settings_file.write_text(
                json.dumps(
                    {
                        "buckets": buckets
                        or int(spark.conf.get("spark.sql.shuffle.partitions"))
                    }
                )
            )
        self.buckets = int(json.loads(settings_file.read_text())["buckets"])
        self._table = (
            "digest_index_"
            + hashlib.sha256(f"{self._root.uri} {self.buckets}".encode()).hexdigest()[
                :24
            ]
        )
        escaped_uri = self._root.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, delivery string, part int)
            USING parquet PARTITIONED BY (part)
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_uri}'"""
        )
        spark.catalog.recoverPartitions(self._table)

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_) -> None:
        """Drop the table from the catalog. Its data files and previously returned results are unaffected."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return a snapshot of each committed ``digest`` with its ``keep_id`` and originating ``delivery``."""
        return (
            self._spark.table(self._table)
            .filter(F.col("part").isin(self._parts(_COMPLETE)))
            .drop("part")
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def deduplicate(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Flag which documents to keep and add their digests to the index.

        Texts are duplicates if they differ only in ASCII whitespace; null, empty and blank texts all match.
        A text indexed by an earlier delivery is not kept. Among new duplicates, the one with the most code
        points is kept, with ties broken by smallest ``doc_id`` (nulls last). If that row is repeated, exactly
        one copy is kept. Rerunning a delivery under the same name is idempotent.

        Returns every row's ``doc_id``, ``keep_id``, ``group_size`` (within this delivery), ``kept``,
        ``digest`` and ``key`` (see ``document_key``). Texts are hashed without truncation, empty input
        produces empty output, and other columns are ignored.
        """
        rank = F.struct(
            (-F.length("text")).alias("shortness"),
            F.isnull("doc_id").alias("nameless"),
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
        )
        columns = [
            text_digest(F.col("text")).alias("digest"),
            document_key().alias("key"),
            rank.alias("rank"),
        ]
        hashed_docs = materialize(select_id_and_text(docs).select(columns))
        groups = materialize(
            hashed_docs.groupBy("digest").agg(
                F.min("rank").alias("best"), F.count("*").alias("group_size")
            )
        )
        self._append(
            self.unseen(groups).select("digest", "best.doc_id", F.lit(delivery))
        )
        indexed_groups = materialize(
            groups.join(self.entries().hint("merge"), "digest")
        )
        is_canonical = (F.col("delivery") == delivery) & F.col(
            "rank.doc_id"
        ).eqNullSafe(F.col("keep_id"))
        is_kept = is_canonical & (F.col("rank.row") == F.col("best.row"))
        return hot_key_join(hashed_docs, indexed_groups, ["digest"], "inner").select(
            "key.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "key",
        )

    def _append(self, entries: DataFrame) -> None:
        partition_id = max(self._parts(_STARTED_MARKER), default=0) + 1
        partition_dir = self._root / f"part={partition_id}"
        (partition_dir / _STARTED_MARKER).write_text("")
        entries.withColumn("part", F.lit(partition_id)).repartition(
            self.buckets, "digest"
        ).write.insertInto(self._table)
        (partition_dir / _COMPLETE).write_text("")

    def _parts(self, marker: str) -> list[int]:
        return [
            int(path.split("/")[0].removeprefix("part="))
            for path in self._root.glob(f"part=*/{marker}")
        ]
