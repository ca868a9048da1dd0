"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from streetledger.llm import (
    chat,
    decontamination,
    fingerprints,
    language,
    licenses,
    packing,
    sharding,
    simhash,
    substrings,
    url_filter,
)
from streetledger.llm.tables import Corpus
from streetledger.llm.texts import encode_utf8


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = packing.TOKENIZER,
    window: int = packing.CONTEXT_LENGTH,
) -> DataFrame:
    """Pack tokenized documents into training sequences with little padding, returning one row per chunk."""
    return packing.tokenize_and_pack(
        Corpus(spark, data_dir).documents, tokenizer, window, keep_ids=False
    )


def filter_page_urls(
    spark: SparkSession,
    data_dir: str,
    block: Sequence[str] = ("net/", "example.com/de/"),
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
) -> DataFrame:
    """Allow or block each crawled page using the longest host-and-path rule that matches its URL."""
    rule_rows = [(rule, url_filter.BLOCK) for rule in block] + [
        (rule, url_filter.ALLOW) for rule in allow
    ]
    url = concat(lit("://"), "rule")
    rules = spark.createDataFrame(rule_rows, "rule string, verdict string").withColumns(
        {"host": url_filter.extract_host(url), "path": url_filter.extract_path(url)}
    )
    pages = Corpus(spark, data_dir).web_pages.select("page_id", "url")
    return url_filter.apply_url_rules(pages, url_filter.compile_rules(rules)).drop(
        "url"
    )


def format_conversations(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = chat.TOKENIZER,
    tree_tokens: int = chat.MAX_TREE_TOKENS,
) -> DataFrame:
    """Convert conversations to token prefix trees with positions, a loss mask and attention intervals."""
    return chat.build_trees(
        Corpus(spark, data_dir).conversations, tokenizer, tree_tokens
    )


def group_edited_copies(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = fingerprints.MAX_EDITS,
    edit_share: float = fingerprints.MAX_EDIT_RATIO,
) -> DataFrame:
    """Cluster documents that are within a small relative or absolute edit distance of each other."""
    return fingerprints.cluster_by_edit_distance(
        Corpus(spark, data_dir).documents, max_edits, edit_share=edit_share
    )


def scan_licenses(
    spark: SparkSession, data_dir: str, sample_size: int = licenses.SAMPLE_SIZE
) -> DataFrame:
    """Detect each document's license families and the paragraphs that state them."""
    documents = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return licenses.with_licenses(
        documents, licenses.train_scanner(documents, sample_size=sample_size)
    ).drop("text")


def find_contamination(
    spark: SparkSession,
    data_dir: str,
    passage_chars: int = decontamination.PASSAGE_CHARS,
    max_edits: int = decontamination.MAX_EDITS,
) -> DataFrame:
    """Report whether each document contains a benchmark passage, its top matching item, and any short items quoted."""
    corpus = Corpus(spark, data_dir)
    leaks = decontamination.find_leaks(
        corpus.documents, corpus.benchmark, passage_chars, max_edits
    )
    short_quotes = decontamination.find_short_quotes(corpus.documents, corpus.benchmark)
    return decontamination.contamination_report(corpus.documents, leaks, short_quotes)


def identify_languages(
    spark: SparkSession, data_dir: str, sample_size: int = language.SAMPLE_SIZE
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = Corpus(spark, data_dir).documents
    is_held_out = crc32(encode_utf8(col("doc_id"))) % 3 == 1
    prediction = language.train_identifier(
        documents.filter(~is_held_out), sample_size
    ).predict(col("text"))
    predicted = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    ``grown_shard`` is null because adding a shard would move every boundary.
    """
    text = col("text")
    metadata = {
        "size": sharding.size_of(text),
        "text_crc32": crc32(encode_utf8(text)),
        "law": lit("bytes"),
    }
    sharded = sharding.assign_shards(
        Corpus(spark, data_dir).documents.withColumns(metadata), shards
    )
    return sharded.select(
        "doc_id", *metadata, "shard", "slot", lit(None).cast("int").alias("grown_shard")
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def measure_repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Count the words each document duplicates from earlier documents, and hash the remaining words."""
    deduplicated = substrings.find_duplicate_substrings(
        Corpus(spark, data_dir).documents, window_words
    )
    normalized = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(encode_utf8(normalized), 256).alias("kept_sha256"),
    )
