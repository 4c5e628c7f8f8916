"""Name -> job lookup used by the command line and the test suite.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per raw table, and returns a DataFrame.
"""

from __future__ import annotations

from martlet.plans import commerce, export, incremental, operations, setup, star

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (commerce, ("kpi_daily", "kpi_monthly", "monthly_kpis", "product_performance", "product_top20",
                    "customer_value", "mau_monthly", "monthly_mau", "login_to_buy_monthly", "customer_metrics",
                    "kpi_daily_filled", "monthly_revenue_growth", "running_revenue_ytd",
                    "kpi_monthly_current_orders", "status_mix_monthly", "top_customers_per_month",
                    "new_vs_returning_buyers", "order_cohort_retention", "login_buy_overlap_monthly",
                    "category_revenue_rollup", "approx_order_value_quantiles", "daily_active_users",
                    "approx_daily_active_users", "approx_mau_monthly", "rolling_28d_active_users",
                    "login_heatmap", "login_sessions", "customer_rfm_scores", "surrogate_customer_keys",
                    "customer_identity_groups", "product_pairs", "frequent_itemsets", "heavy_hitter_products",
                    "quality_report", "order_subtotal_mismatch", "customer_segments", "product_recommendations",
                    "churn_risk_scores", "revenue_forecast", "daily_revenue_anomalies", "product_trends",
                    "repeat_purchase_survival", "revenue_by_login_channel", "active_users_any_range",
                    "store_purchase_sequences", "store_product_groups")),
        (incremental, ("quarantine_bad_orders", "order_upsert_latest")),
        (export, ("etl_extract_validate_export", "publish_kpi_views", "csv_export_roundtrip")),
        (operations, ("check_primary_keys", "check_foreign_keys", "check_not_null", "check_types",
                      "check_domains", "conform_tickets", "ticket_kpis_monthly", "team_resolution_monthly",
                      "agent_csat_ranking", "ticket_backlog_daily", "incident_sla_monthly",
                      "incident_severity_summary", "tickets_during_incidents", "service_health_daily",
                      "approx_resolution_percentiles", "peak_open_tickets")),
        (setup, ("load_service_dim", "load_team_dim", "load_agent_dim", "load_ticket_batches",
                 "load_incident_batches", "operations_warehouse_setup")),
        (star, ("commerce_warehouse_load",)),
    )
    for name in names
}
