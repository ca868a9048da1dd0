import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from streetledger.operators import joins, skew
from streetledger.schemas import RAW
from tests.support.comparing import assert_same_rows, get_physical_plan
from tests.support.rows import make_request


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300 rows, where a third have key 0 and a tenth have a null key."""
    key = when(col("id") < 100, 0).when(col("id") >= 130, col("id") % 90 + 1)
    return spark.range(300).withColumn("key", key)


def test_salting_distributes_and_replicates_only_hot_keys(spark, lopsided, as_if_large):
    salting = skew.Salting(lopsided, ["key"])
    assert (
        salting.spread(lopsided, by="id")
        .groupBy("salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 10
    )
    replicated_df = salting.repeat(spark.range(2).toDF("key"))
    assert_same_rows(replicated_df.groupBy("key").count(), [(0, 34), (1, 1)])


def test_find_hot_keys_returns_most_frequent_keys_up_to_limit(
    lopsided, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_BUSY_KEYS", 1)
    assert_same_rows(skew.find_hot_keys(lopsided, ["key"]).select("count"), [(100,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, as_if_large, how):
    lookup_df = spark.range(0, 200, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    assert_same_rows(
        skew.skew_join(lopsided, lookup_df, ["key"], "id", how),
        lopsided.join(lookup_df, "key", how),
    )


def test_prefilter_keeps_matching_sr_numbers_including_null(frame, as_if_large):
    def make_requests_df(*sr_numbers):
        return frame(
            RAW,
            *(
                make_request(sr_number, created_hour=hour)
                for hour, sr_number in enumerate(sr_numbers)
            ),
        )

    filtered_df = skew.prefilter_by_requests(
        make_requests_df(*"aaaaaaa", None, "b"), make_requests_df("a", "a", None, "c")
    )
    assert_same_rows(filtered_df, make_requests_df(*"aaaaaaa", None))


@pytest.mark.parametrize(
    ("lookup_rows", "is_broadcast"), [(1_000, True), (100_000_000, False)]
)
def test_lookup_is_broadcast_only_when_small(
    spark, configure, lookup_rows, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(10**9).join(
        joins.broadcast_if_small(spark.range(lookup_rows)), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("most_lookups", [0, 10])
def test_key_filter_returns_same_rows_with_predicate_or_join(
    spark, lopsided, as_if_large, monkeypatch, most_lookups
):
    monkeypatch.setattr(skew, "MOST_LOOKUPS", most_lookups)
    filtered_df = skew.build_key_filter(spark.range(3).toDF("key"), "key")(lopsided)
    assert ("Join" in get_physical_plan(filtered_df)) == (most_lookups == 0)
    assert_same_rows(filtered_df.select("id", "key"), lopsided.filter("key < 3"))


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_bloom_filter_split_has_no_false_negatives_or_overlapping_keys(
    lopsided, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    members = lopsided.filter("key < 30 OR key IS NULL")
    candidates, unmatched = joins.split_by_bloom_filter(
        lopsided, ["key"], members.select(xxhash64("key").alias("key_hash"))
    )
    assert_same_rows(candidates.union(unmatched), lopsided)
    members, candidates, unmatched = (
        {row.key for row in df.collect()} for df in (members, candidates, unmatched)
    )
    assert members <= candidates and candidates.isdisjoint(unmatched)
    assert (members == candidates) == (words > 1)


def test_file_is_repartitioned_only_to_increase_parallelism(spark, configure, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    input_path = tmp_path / "lines.txt"
    input_path.write_text("a line\n" * 100 * parallelism)
    assert (
        skew.ensure_parallelism(
            spark.read.text(str(input_path)), "value"
        ).rdd.getNumPartitions()
        == parallelism
    )
    configure("spark.sql.files.maxPartitionBytes", "100")
    assert (
        skew.ensure_parallelism(
            spark.read.text(str(input_path)), "value"
        ).rdd.getNumPartitions()
        == 7 * parallelism
    )
