"""Every job and report by name, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from partsflow.plans import duplicate_customers, level_shifts, live_orders, purchase_patterns, recommendations, retention, review_search
from partsflow.plans import catalog, curation, customers, facts, history, loads, marts, masking, quality, refresh, sales, sketches
from partsflow.streaming import jobs as streams
from partsflow.streaming import order_events

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # The nightly chain and its business tables.
    "stage_exports": curation.run_stage_exports,
    "curate_tables": curation.run_curate_tables,
    "customer_addresses": marts.run_customer_addresses,
    "branch_states": marts.run_branch_states,
    "products_expanded": marts.run_products_expanded,
    "orders_expanded": marts.run_orders_expanded,
    "orders_expanded_tier_matched": marts.run_orders_expanded_tier_matched,
    "order_summary": marts.run_order_summary,
    "publish_samples": refresh.run_publish_samples,
    # Sales.
    "order_revenue": sales.run_order_revenue,
    "daily_sales": sales.run_daily_sales,
    "sales_by_branch_state_month": sales.run_sales_by_branch_state_month,
    "branch_rank_in_state_month": sales.run_branch_rank_in_state_month,
    "sales_by_customer_state": sales.run_sales_by_customer_state,
    "payment_method_mix": sales.run_payment_method_mix,
    "make_year_sales": sales.run_make_year_sales,
    "category_labels": sales.run_category_labels,
    "sales_by_category_label": sales.run_sales_by_category_label,
    "top_skus_by_units": sales.run_top_skus_by_units,
    "top_customers_by_spend": sales.run_top_customers_by_spend,
    "sku_monthly_sales": sales.run_sku_monthly_sales,
    "sales_by_quantity_tier": sales.run_sales_by_quantity_tier,
    # Customers.
    "customer_order_span": customers.run_customer_order_span,
    "rfm_metrics": customers.run_rfm_metrics,
    "customer_cohort_retention": customers.run_customer_cohort_retention,
    "running_spend_per_customer": customers.run_running_spend_per_customer,
    "customers_without_orders": customers.run_customers_without_orders,
    "conflicting_customer_versions": customers.run_conflicting_customer_versions,
    "customer_identity_clusters": customers.run_customer_identity_clusters,
    "customer_segments": customers.run_customer_segments,
    "customer_history": history.run_customer_history,
    "orders_with_customer_at_order": history.run_orders_with_customer_at_order,
    "publish_masked_tables": masking.run_publish_masked_tables,
    "expire_inactive_customers": retention.run_expire_inactive_customers,
    # Data quality.
    "quarantine_order_lines": quality.run_quarantine_order_lines,
    "dedup_order_lines": quality.run_dedup_order_lines,
    "repeated_sku_orders": quality.run_repeated_sku_orders,
    "order_size_histogram": quality.run_order_size_histogram,
    "delivery_lead_times": quality.run_delivery_lead_times,
    "delivery_date_anomalies": quality.run_delivery_date_anomalies,
    "branch_fulfilment_sla": quality.run_branch_fulfilment_sla,
    "orphan_keys_report": quality.run_orphan_keys_report,
    "invalid_customer_addresses": quality.run_invalid_customer_addresses,
    "branch_name_anomalies": quality.run_branch_name_anomalies,
    "tier_price_anomalies": quality.run_tier_price_anomalies,
    "column_profile": quality.run_column_profile,
    # Catalogue.
    "products_without_sales": catalog.run_products_without_sales,
    "stock_by_category": catalog.run_stock_by_category,
    "list_price_deviation": catalog.run_list_price_deviation,
    "basket_pairs": catalog.run_basket_pairs,
    "sku_rolling_7day_units": catalog.run_sku_rolling_7day_units,
    "demand_forecast_sku_month": catalog.run_demand_forecast_sku_month,
    # Business facts.
    "facts_cleaned": facts.run_facts_cleaned,
    "facts_by_category_day": facts.run_facts_by_category_day,
    "facts_load_delay_profile": facts.run_facts_load_delay_profile,
    "review_ratings_by_branch": facts.run_review_ratings_by_branch,
    "returns_rate_by_branch": facts.run_returns_rate_by_branch,
    "review_word_counts": facts.run_review_word_counts,
    "facts_funnel_by_month": facts.run_facts_funnel_by_month,
    # Approximate.
    "approx_distinct_customers_by_branch_month": sketches.run_approx_distinct_customers_by_branch_month,
    "approx_order_revenue_quantiles": sketches.run_approx_order_revenue_quantiles,
    "approx_sku_heavy_hitters": sketches.run_approx_sku_heavy_hitters,
    # Customers' behaviour and branches over time.
    "recommend_parts": recommendations.run_recommend_parts,
    "repurchase_survival": customers.run_repurchase_survival,
    "visit_sessions": facts.run_visit_sessions,
    "sales_cube": sales.run_sales_cube,
    "sales_level_shifts": level_shifts.run_sales_level_shifts,
    "customer_fuzzy_matches": duplicate_customers.run_duplicate_customers,
    "next_part_patterns": purchase_patterns.run_next_part_patterns,
    "review_search": review_search.run_review_search,
    # Streaming, driven over the files already landed.
    "stream_returns_after_change": order_events.run_stream_returns_after_change,
    "stream_stalled_orders": order_events.run_stream_stalled_orders,
    "stream_order_summary": streams.run_stream_order_summary,
    "stream_branch_daily_sales": streams.run_stream_branch_daily_sales,
    "stream_stock_available": streams.run_stream_stock_available,
    "stream_facts_dedup": streams.run_stream_facts_dedup,
    "stream_facts_hourly_counts": streams.run_stream_facts_hourly_counts,
    "stream_facts_watermarked_windows": streams.run_stream_facts_watermarked_windows,
}

#: Loads and merges; these also take the table to load into, ``target``.
LOADS: dict[str, Callable[..., DataFrame]] = {
    "incremental_order_load": loads.run_incremental_order_load,
    "merge_facts_upsert": loads.run_merge_facts_upsert,
    "merge_customer_versions": loads.run_merge_customer_versions,
    "merge_order_changes": loads.run_merge_order_changes,
    "incremental_orders_expanded": live_orders.run_incremental_orders_expanded,
}
JOBS |= LOADS
