"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. Empty input produces empty output. See the individual operators for how they
handle nulls, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from streetledger.llm import decontamination, language, packing, simhash, substrings
from streetledger.llm.tables import Corpus
from streetledger.sources.scratch import chain_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts with no letters or no clear language."""
    return language.filter_by_language(docs, language.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Exact duplicate rows are also removed."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    deduped = substrings.remove_duplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, Corpus(spark, sf_dir).benchmark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return packing.tokenize_and_pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return chain_materialized(Corpus(spark, sf_dir).documents, steps)
