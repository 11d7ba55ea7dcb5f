"""Tests that household histories are sorted in partitions of bounded size."""

from pyspark.sql.functions import lit, spark_partition_id

from basketlens import session
from basketlens.models.effects import household_uplift_model
from basketlens.models.features import with_history_features
from tests.support import assert_rows_equal, collect_rows, write_tables


def test_partition_count_scales_with_households(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 400, raising=False)
    households_df = spark.range(2_000).selectExpr("string(id) AS household_key")
    visits_df = households_df.selectExpr(
        "*", "5 AS day", "0L AS coupon_lines", "100L AS sales"
    )
    features_df = with_history_features(
        households_df.withColumn("as_of", lit(7)), visits_df
    )
    partition_sizes = collect_rows(
        features_df.groupBy(spark_partition_id(), "recency_days").count()
    )
    assert max(count for _, _, count in partition_sizes) < 200
    assert sum(count for _, recency, count in partition_sizes if recency == 2) == 2_000


def test_uplift_model_repartitions_both_histories(
    spark, tmp_path, monkeypatch, watch_stored
):
    def count_history_partitions(df) -> int | None:
        is_history = "so_far" in df.columns and "propensity" not in df.columns
        return df.rdd.getNumPartitions() if is_history else None

    monkeypatch.setattr(session, "ROWS_PER_TASK", 1, raising=False)
    source = write_tables(
        tmp_path,
        transaction_data=[{"household_key": key, "day": 1} for key in "abcd"],
        campaign_desc=[("TypeA", "1", 1, 9)],
    )
    partition_counts = watch_stored(count_history_partitions)
    assert_rows_equal(
        household_uplift_model(spark, source).select("household_key"), zip("abcd")
    )
    assert [count >= 16 for count in partition_counts if count] == [True, True]
