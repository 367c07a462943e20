"""Physical plans have the shape the jobs are designed for: no Python evaluation, no
shuffle where none is needed, column pruning down to the Parquet scan."""

from __future__ import annotations

import pytest

from conftest import data_dir
from partsflow.jobs import JOBS
from partsflow.plans import curation, marts, quality, retention, sales
from partsflow.sources.exports import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Reports whose plans can be inspected without running them (no writes, no streams).
PURE_REPORTS = [
    "order_revenue", "daily_sales", "sales_by_branch_state_month", "branch_rank_in_state_month",
    "sales_by_customer_state", "payment_method_mix", "make_year_sales", "category_labels",
    "sales_by_category_label", "top_skus_by_units", "top_customers_by_spend", "customer_order_span",
    "rfm_metrics", "customer_cohort_retention", "running_spend_per_customer", "customers_without_orders",
    "conflicting_customer_versions", "repeated_sku_orders", "order_size_histogram", "delivery_lead_times",
    "delivery_date_anomalies", "orphan_keys_report", "invalid_customer_addresses", "branch_name_anomalies",
    "tier_price_anomalies", "column_profile", "products_without_sales", "stock_by_category",
    "list_price_deviation", "sku_rolling_7day_units", "facts_by_category_day", "facts_load_delay_profile",
    "review_ratings_by_branch", "returns_rate_by_branch", "review_word_counts",
    "approx_order_revenue_quantiles", "sku_monthly_sales", "facts_funnel_by_month",
    "sales_by_quantity_tier", "branch_fulfilment_sla", "basket_pairs",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_no_python_evaluation(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_curation_needs_no_shuffle(spark):
    df = curation.curate_table(read_export(spark, data_dir("sf0.001"), "ordenes"))
    assert "Exchange" not in plan_text(df)


def test_order_summary_has_one_shuffle_and_prunes_columns(spark):
    df = marts.build_order_summary(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    for used in ("orden_id", "sku", "precio", "fecha_orden"):
        assert used in read_schema
    for unused in ("cliente_id", "cantidad", "fecha_envio", "fecha_entrega"):
        assert unused not in read_schema


def test_aggregations_are_partial_before_the_shuffle(spark):
    text = plan_text(sales.run_daily_sales(spark, data_dir("sf0.001")))
    assert "partial_count" in text or "partial_sum" in text


def test_sales_cube_repeats_no_orders_or_customers_for_its_levels(spark):
    text = plan_text(sales.run_sales_cube(spark, data_dir("sf0.001")))
    repeated = [line for line in text.split("\n") if "Expand" in line]
    assert repeated and not any("orden_id" in line or "cliente_id" in line for line in repeated)


def test_order_lines_are_dealt_out_before_copies_are_counted(spark):
    text = plan_text(quality.dedup_order_lines(read_export(spark, data_dir("sf0.001"), "ordenes")))
    assert text.count("Exchange") == 1 and "Aggregate" not in text[text.index("Exchange"):]


def test_plain_text_is_not_looked_up_character_by_character(spark):
    text = plan_text(curation.curate_table(read_export(spark, data_dir("sf0.001"), "ordenes")))
    assert text.count("translate(") == text.count("ELSE translate(") > 0


def test_only_rows_before_the_retention_period_are_looked_up(spark):
    # Made-up order lines for the test: old, recent, unreadable date, no customer.
    dates = [("C1", "2015-01-01"), ("C2", "2021-01-01"), ("C1", "?"), (None, "2015-01-01")]
    lines = spark.createDataFrame(dates, "cliente_id string, fecha_orden string")
    nobody = spark.createDataFrame([], "cliente_id string")
    kept = retention.without_expired("ordenes", lines, nobody).collect()
    # With no active customers given, a recent line keeps its customer only if it isn't looked up.
    assert sorted(map(str, (r["cliente_id"] for r in kept))) == ["C2", "None", "None", "None"]


def test_columns_of_known_type_are_only_counted(spark):
    df = spark.createDataFrame([("1", "1"), (None, "2")], "orden_id string, cantidad string")
    stats = curation.column_type_stats(df, known=["orden_id"])
    assert stats == {"orden_id": {"nulls": 1}, "cantidad": {"nulls": 0, "values": 2, "bigint": 2, "double": 2, "boolean": 0}}
