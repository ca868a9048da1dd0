import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from streetledger.llm import queries, sharding
from streetledger.llm.frames import bucket_index
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import assert_same_rows, get_physical_plan, collect_tuples


def assert_balanced_and_contiguous(
    rows: list[tuple[int, int, int]], num_shards: int
) -> None:
    """Assert that the (size, shard, slot) rows form size-balanced shards with contiguous, zero-based slots."""
    shard_sizes = [0] * num_shards
    slots_by_shard = defaultdict(list)
    for size, shard, slot in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sum(shard_sizes) / num_shards
    max_deviation = max(sharding.TOLERANCE * target_size, *(size for size, *_ in rows))
    assert all(
        abs(cumulative_size - i * target_size) <= max_deviation
        for i, cumulative_size in enumerate(accumulate(shard_sizes), 1)
    )


def collect_shard_assignments(sharded_df) -> list[tuple[int, int, int]]:
    return collect_tuples(
        sharded_df.select(sharding.size_of(col("text")), "shard", "slot")
    )


@pytest.mark.parametrize("bounds", [[], [3], [1, 3, 3, 8], list(range(9))])
def test_bucket_index_counts_bounds_at_or_below_value(spark, bounds):
    buckets_df = spark.range(-1, 10).select("id", bucket_index(col("id"), bounds))
    assert_same_rows(
        buckets_df,
        [(value, sum(bound <= value for bound in bounds)) for value in range(-1, 10)],
    )


def test_sharding_balances_sample_and_colocates_duplicates_in_one_shuffle_without_python_udfs(
    spark, sample_dir, corpus
):
    sharded_df = queries.shard_documents(spark, sample_dir)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert_balanced_and_contiguous(
        collect_tuples(sharded_df.select("size", "shard", "slot")), 8
    )
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_tuples(corpus.documents.select("doc_id", "text"))
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    assert sharded_df.select("text_crc32", "shard").distinct().count() == len(
        {text for _, text in texts}
    )


def test_sharding_with_duplicate_skew_is_balanced_and_independent_of_partitioning(
    documents, configure
):
    docs = documents([(n, generate_text(n if n % 3 else 0, 10)) for n in range(1_500)])
    baseline = collect_tuples(
        sharding.assign_shards(docs, 8).select("doc_id", "shard", "slot")
    )
    configure("spark.sql.shuffle.partitions", "40")
    repartitioned_df = sharding.assign_shards(docs.repartition(5), 8)
    assert_balanced_and_contiguous(collect_shard_assignments(repartitioned_df), 8)
    assert_same_rows(repartitioned_df.select("doc_id", "shard", "slot"), baseline)


@pytest.mark.parametrize("shards", [1, 20])
def test_assigns_all_edge_case_rows_and_preserves_other_columns(documents, shards):
    sharded_df = sharding.assign_shards(documents(EDGE_CASE_ROWS), shards)
    assert_balanced_and_contiguous(collect_shard_assignments(sharded_df), shards)
    assert_same_rows(
        sharded_df.drop("shard", "slot"),
        documents(EDGE_CASE_ROWS).drop("shard", "slot"),
    )


def test_written_shards_contain_every_document(spark, documents, tmp_path):
    docs = documents([(n, generate_text(n, 10)) for n in range(50)]).select(
        "doc_id", "text"
    )
    sharding.write_shards(docs, str(tmp_path / "out"), 3)
    assert sorted(
        shard_dir.name for shard_dir in (tmp_path / "out").glob("shard=*")
    ) == ["shard=0", "shard=1", "shard=2"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"), docs
    )


def test_empty_input_returns_no_rows(documents):
    assert sharding.assign_shards(documents([]), 8).collect() == []
