"""Each job against its reference SQL (DuckDB over the same Parquet tables)."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.oracle import compare
from tidemark.plans import (
    activity_jobs,
    audit_jobs,
    change_jobs,
    dashboard_jobs,
    diff_jobs,
    guest_jobs,
    history_jobs,
    macro_jobs,
    metric_jobs,
    model_jobs,
    preview_jobs,
    restatement_jobs,
    table_jobs,
)
from tidemark.streaming import jobs as stream_jobs

SQL_DIR = Path(__file__).resolve().parents[1] / "tidemark" / "plans" / "sql"

JOBS = {
    "audit_not_null": audit_jobs.audit_not_null,
    "audit_unique_values": audit_jobs.audit_unique_values,
    "audit_accepted_values": audit_jobs.audit_accepted_values,
    "audit_number_of_rows": audit_jobs.audit_number_of_rows,
    "audit_forall": audit_jobs.audit_forall,
    "audit_accepted_range": audit_jobs.audit_accepted_range,
    "audit_at_least_one": audit_jobs.audit_at_least_one,
    "audit_not_constant": audit_jobs.audit_not_constant,
    "audit_not_empty_string": audit_jobs.audit_not_empty_string,
    "audit_not_null_proportion": audit_jobs.audit_not_null_proportion,
    "audit_not_accepted_values": audit_jobs.audit_not_accepted_values,
    "audit_sequential_values": audit_jobs.audit_sequential_values,
    "audit_unique_combination": audit_jobs.audit_unique_combination,
    "audit_mutually_exclusive_ranges": audit_jobs.audit_mutually_exclusive_ranges,
    "audit_valid_uuid": audit_jobs.audit_valid_uuid,
    "audit_valid_http_method": audit_jobs.audit_valid_http_method,
    "audit_valid_url": audit_jobs.audit_valid_url,
    "audit_valid_email": audit_jobs.audit_valid_email,
    "audit_match_regex_list": audit_jobs.audit_match_regex_list,
    "audit_not_match_regex_list": audit_jobs.audit_not_match_regex_list,
    "audit_match_like_list": audit_jobs.audit_match_like_list,
    "audit_not_match_like_list": audit_jobs.audit_not_match_like_list,
    "audit_z_score": audit_jobs.audit_z_score,
    "audit_string_length_between": audit_jobs.audit_string_length_between,
    "audit_string_length_equal": audit_jobs.audit_string_length_equal,
    "audit_stddev_in_range": audit_jobs.audit_stddev_in_range,
    "audit_mean_in_range": audit_jobs.audit_mean_in_range,
    "audit_kl_divergence": audit_jobs.audit_kl_divergence,
    "audit_chi_square": audit_jobs.audit_chi_square,
    "custom_audit_orphan_lines": audit_jobs.custom_audit_orphan_lines,
    "audit_report": audit_jobs.audit_report,
    "row_diff": diff_jobs.row_diff,
    "diff_summary": diff_jobs.diff_summary,
    "diff_column_stats": diff_jobs.diff_column_stats,
    "grain_check": diff_jobs.grain_check,
    "normalized_key": diff_jobs.normalized_key,
    "deduplicate_latest": history_jobs.deduplicate_latest,
    "surrogate_key": macro_jobs.surrogate_key,
    "safe_arithmetic": macro_jobs.safe_arithmetic,
    "safe_divide": macro_jobs.safe_divide,
    "union_common": macro_jobs.union_common,
    "diner_distance": macro_jobs.diner_distance,
    "item_pivot_by_day": macro_jobs.item_pivot_by_day,
    "orders_per_day_spine": macro_jobs.orders_per_day_spine,
    "metric_total_ordered_items": metric_jobs.metric_total_ordered_items,
    "metric_items_per_order": metric_jobs.metric_items_per_order,
    "metric_join_path": metric_jobs.metric_join_path,
    "request_archive": activity_jobs.request_archive,
    "order_app_usage": activity_jobs.order_app_usage,
    "customer_retention": guest_jobs.customer_retention,
    "dish_pairs": guest_jobs.dish_pairs,
    "dish_funnel": guest_jobs.dish_funnel,
    "forward_only_change": change_jobs.forward_only_change,
    "status_dashboard": dashboard_jobs.status_dashboard,
    "revenue_change_preview": preview_jobs.revenue_change_preview,
    "metric_multi_fact": metric_jobs.metric_multi_fact,
    "partitioned_table_write": table_jobs.partitioned_table_write,
    "clone_table": table_jobs.clone_table,
    "delete_where": table_jobs.delete_where,
    "update_where": table_jobs.update_where,
    "conform_to_schema": table_jobs.conform_to_schema,
    "replace_by_time_range": table_jobs.replace_by_time_range,
    "merge_when_matched": table_jobs.merge_when_matched,
    "merge_filtered": table_jobs.merge_filtered,
    "waiter_names_seed": table_jobs.waiter_names_seed,
    "environment_promotion": table_jobs.environment_promotion,
    "stream_order_upsert": stream_jobs.stream_order_upsert,
    "stream_request_windows": stream_jobs.stream_request_windows,
    "customer_revenue_by_day": model_jobs.customer_revenue_by_day,
    "waiter_revenue_by_day": model_jobs.waiter_revenue_by_day,
    "restate_revenue_range": model_jobs.restate_revenue_range,
    "order_item_fact": model_jobs.order_item_fact,
    "diner_dim_masked": model_jobs.diner_dim_masked,
    "write_audit_publish_revenue": model_jobs.write_audit_publish_revenue,
    "customer_revenue_lifetime_backfill": model_jobs.customer_revenue_lifetime_backfill,
    "marketing_history_backfill": history_jobs.marketing_history_backfill,
    "scd2_current": history_jobs.scd2_current,
    "scd2_deleted_keys": history_jobs.scd2_deleted_keys,
    "scd2_inclusive_view": history_jobs.scd2_inclusive_view,
    "scd2_as_of_join": history_jobs.scd2_as_of_join,
    "customers_current": model_jobs.customers_current,
    "active_customers": model_jobs.active_customers,
    "status_count_blueprint": model_jobs.status_count_blueprint,
    "metric_orders_by_status": metric_jobs.metric_orders_by_status,
    "metric_orders_from_active": metric_jobs.metric_orders_from_active,
    "waiter_as_customer_by_day": model_jobs.waiter_as_customer_by_day,
    "late_row_lookback": model_jobs.late_row_lookback,
    "order_upsert_by_key": model_jobs.order_upsert_by_key,
    "late_order_report": restatement_jobs.late_order_report,
    "restate_downstream_revenue": restatement_jobs.restate_downstream_revenue,
    "dish_sales_by_month": restatement_jobs.dish_sales_by_month,
    "dish_ranking": restatement_jobs.dish_ranking,
}

# Jobs that replay hundreds of daily (or weekly) loads; checked on the smallest tables only.
DAILY_REPLAYS = {
    "customer_revenue_lifetime": model_jobs.customer_revenue_lifetime,
    "append_requests": table_jobs.append_requests,
    "marketing_scd2_by_time": history_jobs.marketing_scd2_by_time,
    "marketing_scd2_by_column": history_jobs.marketing_scd2_by_column,
    "scd2_hard_deletes": history_jobs.scd2_hard_deletes,
}


def _sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


@pytest.mark.skipif(not os.environ.get("TIDEMARK_SLOW_TESTS"), reason="replays hundreds of loads; set TIDEMARK_SLOW_TESTS=1")
@pytest.mark.parametrize("name", sorted(DAILY_REPLAYS))
def test_daily_replay_matches_sql(spark, small, name):
    problem = compare(DAILY_REPLAYS[name](spark, small), _sql(name), small)
    assert problem is None, problem
