"""Queries that run each corpus operator on a full table with production settings.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the local directory set in TOKENIZER_DIR.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.chat_template import ChatTemplate
from signalmill.llm.digest_index import DigestIndex
from signalmill.llm.language_id import identify_language, train_language_model
from signalmill.llm.packing import pack_documents
from signalmill.llm.reply_trees import format_threads
from signalmill.llm.secret_scan import BASE_RULES, find_secret_spans
from signalmill.llm.sentence_pieces import SentencePieceCodec
from signalmill.llm.simhash import group_near_duplicates
from signalmill.llm.token_files import read_token_files, write_token_files
from signalmill.llm.tokenizing import broadcast_tokenizer
from signalmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from signalmill.llm.vector_search import quantize, top_inner_products
from signalmill.operators.execution import repartition_small_scan
from signalmill.session import create_temp_dir
from signalmill.sources.tables import read_table

URL_POLICY = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret matches as 'kind:start:end', with counts and a digest of base-rule matches."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id", find_secret_spans(F.col("text"), whole_matches=True).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = SentencePieceCodec(
        spark, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    encoded = docs.withColumn("encoded", codec.encode_checked(F.col("text")))
    return encoded.select(
        "doc_id", F.size("encoded.ids").cast("bigint").alias("n_tokens"), "encoded.*"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's stream offset, token count and checksum."""
    path = (create_temp_dir(spark) / "tokens").path
    tokenizer = broadcast_tokenizer(
        spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all documents using a new digest index and report the retained copy for each."""
    with DigestIndex(spark, create_temp_dir(spark).path) as index:
        dedup_results = index.deduplicate(
            read_table(spark, data_dir, "documents"), delivery="documents"
        )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on a 75% split and predict the language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = identify_language(
        F.col("text"), train_language_model(docs.filter(~held_out))
    )
    return repartition_small_scan(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        shingle_words=4,
        radius=4,
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page by the URL policy, falling back to a model trained on the policy-labelled pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_POLICY, train_url_model(label_by_rules(pages, URL_POLICY))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk. A chunk fills its sequence, so ``offset`` is always 0."""
    return training_sequences(
        repartition_small_scan(read_table(spark, data_dir, "documents")), tokenizer_dir
    ).drop("ids")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 2,048 byte-level BPE token ids, each with a checksum."""
    tokenizer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return pack_documents(docs, tokenizer, max_length=2048).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "batch_id",
        "ids",
    )


def chat_audit(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of the parsed turns and loss-span text."""
    parsed_chats = format_threads(turns, template).select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file path that Spark can open regardless of its default filesystem."""
    if tokenizer_dir:
        return f"{tokenizer_dir}/{name}"
    return f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
