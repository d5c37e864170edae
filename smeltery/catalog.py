"""Registry of the reports, jobs and streams that can be run by name against a live warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.jobs import corrections, gold, maintenance, recovery
from smeltery.jobs.run import Run
from smeltery.models import order_volume, refund_risk
from smeltery.plans import (
    accounts,
    audit,
    estimates,
    history,
    landing_checks,
    operations,
    quality,
    reconciliation,
    sales,
    watermarks,
)
from smeltery.sources.archive import read_numbered_lines
from smeltery.sources.json_files import read_documents
from smeltery.streaming import dimensions, facts, monitors, orders
from smeltery.streaming.runner import Stream

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "order_file_check": landing_checks.validate_order_files,
    "product_file_check": landing_checks.validate_product_files,
    "customer_field_check": landing_checks.validate_customer_files,
    "order_column_types": landing_checks.infer_order_column_types,
    "order_line_defects": landing_checks.find_malformed_order_lines,
    "watermark_skipped_products": landing_checks.find_skipped_products,
    "silver_step_counts": quality.count_cleaning_outcomes,
    "quarantine_reason_counts": quality.count_rejection_reasons,
    "quarantine_order_history": quality.build_rejection_history,
    "duplicate_order_report": quality.find_duplicate_orders,
    "late_order_arrivals": quality.summarize_late_arrivals,
    "order_status_transitions": quality.count_status_transitions,
    "order_file_revisions": quality.detect_file_revisions,
    "warehouse_audit": audit.audit_tables,
    "order_reconciliation": reconciliation.count_order_outcomes,
    "fact_change_feed": reconciliation.detect_fact_changes,
    "stale_fact_rows": reconciliation.find_stale_facts,
    "fact_reference_check": reconciliation.find_unresolved_keys,
    "fact_date_coverage": reconciliation.compute_date_coverage,
    "orphan_key_suggestions": reconciliation.find_misspelt_keys,
    "dim_customer_pending_changes": history.detect_customer_changes,
    "dim_product_pending_changes": history.detect_product_changes,
    "dim_customer_integrity": history.find_dimension_defects,
    "customer_attribute_changes": history.detect_attribute_changes,
    "customer_snapshot_turnover": history.compute_snapshot_turnover,
    "fact_customer_at_order_date": history.join_customer_at_order_date,
    "product_cost_history": history.build_cost_history,
    "linked_customer_accounts": accounts.find_linked_accounts,
    "run_report": operations.summarize_runs,
    "step_health": operations.compute_step_statistics,
    "run_resume_points": operations.find_resume_points,
    "step_volume_alerts": operations.detect_volume_anomalies,
    "latest_watermarks": watermarks.get_watermark_status,
    "weekly_category_revenue": sales.compute_weekly_revenue,
    "weekday_sales_profile": sales.compute_weekday_profile,
    "revenue_by_country_and_tier": sales.compute_revenue_rollup,
    "supplier_margins": sales.compute_supplier_margins,
    "top_products_by_month": sales.get_top_products,
    "customer_order_summary": sales.summarize_customers,
    "signup_cohort_activity": sales.compute_cohort_activity,
    "monthly_tier_migration": sales.compute_tier_migration,
    "discount_code_usage": sales.summarize_discount_usage,
    "daily_revenue": monitors.get_revenue_totals,
    "approx_bronze_profile": estimates.profile_bronze,
    "approx_distinct_buyers": estimates.estimate_buyers_by_period,
    "approx_amount_quantiles": estimates.estimate_amount_quantiles,
    "approx_hot_keys": estimates.find_frequent_keys,
    "refund_risk_scores": refund_risk.score,
    "daily_order_forecast": order_volume.forecast_orders,
}

JOBS: dict[str, Callable[[Run], object]] = {
    "retry_orphans": gold.retry_orphans,
    "resubmit_misspelt": corrections.resubmit_quarantined,
    "erase_deleted_accounts": corrections.erase_customers,
    "replay_dim_customer": recovery.replay_dim_customer,
    "replay_fact_orders": recovery.replay_fact_orders,
    "rebuild_customer_history": recovery.rebuild_customer_history,
    "repair_dim_customer": recovery.repair_dim_customer,
    "close_stale_runs": maintenance.close_stale_runs,
    "fold_bronze_orders": maintenance.deduplicate_bronze,
    "merge_small_files": maintenance.compact_small_files,
    "summarize_buyers": maintenance.summarize_buyers,
    "train_refund_model": maintenance.train_refund_model,
}

STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "silver_orders": orders.maintain_silver_orders,
    "customer_history": dimensions.maintain_customer_history,
    "dim_product": dimensions.maintain_dim_product,
    "fact_orders": facts.maintain_facts,
    "fact_late_dimensions": facts.maintain_facts_with_late_dimensions,
    "order_quality": monitors.monitor_order_quality,
    "daily_revenue": monitors.monitor_daily_revenue,
}


def build_report(run: Run, name: str) -> DataFrame:
    """Build a report on the run's warehouse, resolving inputs from the plan's parameter names."""
    plan = REPORTS[name]
    return plan(
        *(
            _resolve_report_input(run, parameter)
            for parameter in _required_parameters(plan)
        )
    )


def start_stream(stream: Stream, name: str, input_dir: str) -> StreamingQuery:
    """Start a streaming query that reads raw Parquet files from `<input_dir>/<bronze table>`."""
    job = STREAMS[name]
    _, *tables = _required_parameters(job)
    return job(
        stream, *(stream.parquet_rows(f"{input_dir}/{table}") for table in tables)
    )


def _required_parameters(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _resolve_report_input(run: Run, name: str) -> object:
    warehouse = run.warehouse
    match name:
        case "as_of":
            return run.as_of
        case "first_day":
            return run.as_of.date() - timedelta(days=order_volume.FORECAST_DAYS)
        case "known_keys":
            return gold.known_keys(warehouse)
        case "read":
            return warehouse.read
        case "landing_customers":
            return read_documents(warehouse.spark, run.landing_folder("customers"))
        case "landing_orders" | "landing_products":
            return read_numbered_lines(
                warehouse.spark, run.landing_folder(name.removeprefix("landing_"))
            )
        case table:
            return warehouse.read(table)
