"""Catalogue of the jobs by name, for the command line and for scheduling.

Every job is a function of ``(spark, folder)`` that reads the raw tables in
``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from clickcredit.plans import (
    budgets,
    campaign,
    conversion,
    conversions,
    crediting,
    dashboard,
    hygiene,
    leads,
    models,
    organic,
    paths,
    spending,
    traffic,
)
from clickcredit.streaming import incremental, visit_store
from clickcredit.streaming import jobs as streaming

JOBS = {
    # budgets and what clicks became
    "offline_conversion_upload": conversions.offline_conversion_upload,
    "spend_payback_by_month": conversions.spend_payback_by_month,
    "lead_conversion_curve": conversions.lead_conversion_curve,
    "days_from_click_to_close": conversions.days_from_click_to_close,
    "budget_control_monthly": budgets.budget_control_monthly,
    "unit_costs_by_campaign_month": budgets.unit_costs_by_campaign_month,
    "click_fraud_cost": budgets.click_fraud_cost,
    "visitor_profitability": budgets.visitor_profitability,
    "attribution_restatements": conversions.attribution_restatements,
    # last-paid-click attribution
    "visitor_last_paid_touch": campaign.visitor_last_paid_touch,
    "attributed_leads": campaign.attributed_leads,
    "paid_click_leads": campaign.paid_click_leads,
    "campaign_daily": campaign.campaign_daily,
    "campaign_performance": campaign.campaign_performance,
    # funnel of spending campaigns
    "visitor_last_touch": campaign.visitor_last_touch,
    "leads_by_last_touch": campaign.leads_by_last_touch,
    "unique_visitors_by_key": campaign.unique_visitors_by_key,
    "campaign_spend": campaign.campaign_spend,
    "campaign_funnel": campaign.campaign_funnel,
    "unit_costs": campaign.unit_costs,
    "lead_outcome_flags": campaign.lead_outcome_flags,
    # time to convert
    "first_touch_per_lead": conversion.first_touch_per_lead,
    "delay_histogram": conversion.delay_histogram,
    "delay_buckets": conversion.delay_buckets,
    "days_to_convert": conversion.days_to_convert,
    "cumulative_leads": conversion.cumulative_leads,
    # organic traffic against spend
    "daily_organic_visitors": organic.daily_organic_visitors,
    "source_spend_daily": organic.source_spend_daily,
    "daily_spend_pivot": organic.daily_spend_pivot,
    "organic_vs_spend": organic.organic_vs_spend,
    "organic_spend_significance": organic.organic_spend_significance,
    "spend_correlation": organic.spend_correlation,
    # every dashboard output in one scheduled run
    "dashboard_refresh": dashboard.dashboard_refresh,
    # input hygiene
    "curated_visits": hygiene.curated_visits,
    "dedupe_sessions": hygiene.dedupe_sessions,
    "dedupe_leads": hygiene.dedupe_leads,
    "unified_ad_spend": hygiene.unified_ad_spend,
    "utm_variant_audit": hygiene.utm_variant_audit,
    "validate_inputs": hygiene.validate_inputs,
    "bot_visitor_flags": hygiene.bot_visitor_flags,
    "bot_traffic_share_daily": hygiene.bot_traffic_share_daily,
    # traffic
    "hourly_traffic_profile": traffic.hourly_traffic_profile,
    "new_vs_returning_daily": traffic.new_vs_returning_daily,
    "weekly_visitor_cohorts": traffic.weekly_visitor_cohorts,
    "multi_channel_visitors": traffic.multi_channel_visitors,
    "approx_unique_visitors_by_key": traffic.approx_unique_visitors_by_key,
    "approx_daily_visitors": traffic.approx_daily_visitors,
    "approx_top_landing_pages": traffic.approx_top_landing_pages,
    "sampled_visitor_sessions": traffic.sampled_visitor_sessions,
    "landing_page_performance": traffic.landing_page_performance,
    "campaign_audience_overlap": traffic.campaign_audience_overlap,
    # spend over time
    "platform_spend_share": spending.platform_spend_share,
    "spend_pacing": spending.spend_pacing,
    "spend_anomalies": spending.spend_anomalies,
    "spend_without_traffic": spending.spend_without_traffic,
    "creative_performance": spending.creative_performance,
    "spend_response_fit": spending.spend_response_fit,
    "organic_lag_correlation": spending.organic_lag_correlation,
    # CRM
    "lead_status_by_week": leads.lead_status_by_week,
    "lead_velocity": leads.lead_velocity,
    "revenue_by_learning_format": leads.revenue_by_learning_format,
    "repeat_lead_visitors": leads.repeat_lead_visitors,
    "daily_kpi_summary": leads.daily_kpi_summary,
    # crediting rules and returns
    "campaign_roi_monthly": crediting.campaign_roi_monthly,
    "campaign_rank_monthly": crediting.campaign_rank_monthly,
    "cost_per_purchase_by_campaign": crediting.cost_per_purchase_by_campaign,
    "funnel_conversion_by_source_month": crediting.funnel_conversion_by_source_month,
    "unattributed_leads": crediting.unattributed_leads,
    "first_touch_attribution": crediting.first_touch_attribution,
    "attribution_rule_comparison": crediting.attribution_rule_comparison,
    "conversion_delay_percentiles": crediting.conversion_delay_percentiles,
    "approx_days_to_convert_quantiles": crediting.approx_days_to_convert_quantiles,
    "linear_attribution": crediting.linear_attribution,
    "time_decay_attribution": crediting.time_decay_attribution,
    "position_based_attribution": crediting.position_based_attribution,
    # channel paths
    "markov_chain_attribution": paths.markov_chain_attribution,
    "shapley_attribution": paths.shapley_attribution,
    "visitor_paths": paths.visitor_paths,
    "visitor_paths_by_campaign": paths.visitor_paths_by_campaign,
    "top_conversion_paths": paths.top_conversion_paths,
    # learned models
    "purchase_propensity_model": models.purchase_propensity_model,
    "organic_traffic_forecast": models.organic_traffic_forecast,
    # streaming, run to the end of the available input
    "stream_last_paid_touch": streaming.stream_last_paid_touch,
    "stream_attributed_leads": streaming.stream_attributed_leads,
    "stream_campaign_spend": streaming.stream_campaign_spend,
    "stream_unique_visitors_by_key": streaming.stream_unique_visitors_by_key,
    "stream_daily_organic_visitors": streaming.stream_daily_organic_visitors,
    "stream_dedupe_sessions": streaming.stream_dedupe_sessions,
    "stream_lead_outcomes_daily": streaming.stream_lead_outcomes_daily,
    "stream_hourly_traffic": streaming.stream_hourly_traffic,
    "stream_bot_alerts": streaming.stream_bot_alerts,
    "stream_spend_anomaly_alerts": streaming.stream_spend_anomaly_alerts,
    "incremental_campaign_daily": incremental.incremental_campaign_daily,
    "compact_visit_store": visit_store.compact_visit_store,
}
