"""Tests that product attributes are joined to baskets without broadcasting the dimension."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from basketlens import session
from basketlens.operators.dimensions import get_basket_items
from tests.support import get_final_plan, collect_rows


def test_product_join_bounds_partition_size_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200, raising=False)
    lines_df = spark.range(4_000).selectExpr(
        "string(id) basket_id", "string(id % 1000) product_id"
    )
    product_df = spark.range(1_000).selectExpr(
        "string(id) product_id", "'food' department"
    )
    items_df = get_basket_items(lines_df, product_df, "department")
    plan = get_final_plan(items_df)
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 3

    partition_sizes = collect_rows(
        items_df.groupBy(spark_partition_id()).agg(F.count("department"))
    )
    assert max(count for _, count in partition_sizes) < 400
    assert sum(count for _, count in partition_sizes) == 4_000
