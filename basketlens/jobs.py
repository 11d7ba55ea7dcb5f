"""Job registry, keyed by name. Each job takes a session and a ``source`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketlens.analytics import (
    affinity,
    attribution,
    baskets,
    campaigns,
    estimates,
    exposure,
    households,
    products,
    redemptions,
    side_effects,
)
from basketlens.models import (
    audiences,
    effects,
    forecast,
    propensity,
    recommendations,
    weighting,
)
from basketlens.plans import (
    audit,
    backfill,
    end_to_end,
    exports,
    intake,
    landing,
    model_reports,
    publishing,
    refresh,
    staging,
    updates,
)
from basketlens.quality import feeds, keys, values
from basketlens.streaming import campaigns as live_campaigns
from basketlens.streaming import closing
from basketlens.streaming import households as live_households
from basketlens.streaming import intake as live_intake
from basketlens.streaming import kpis as live_kpis

Job = Callable[..., DataFrame]

BATCH_JOBS: list[Job] = [
    # Loading and publishing
    landing.land_datasets,
    landing.export_file_choices,
    landing.zip_csv_scan,
    intake.csv_scan_typed,
    intake.csv_rejects,
    staging.register_stage_tables,
    publishing.enrich_transactions,
    publishing.publish_model,
    publishing.publish_and_query_days,
    publishing.retry_publish,
    updates.publish_delivery,
    updates.publish_reloaded_days,
    model_reports.reports_from_model,
    audit.stale_days,
    end_to_end.files_to_model,
    backfill.backfill,
    refresh.refresh_days,
    refresh.upsert_daily_kpis,
    refresh.refresh_change_report,
    exports.headerless_csv_export,
    exports.export_day_ranges,
    exports.preview_tables,
    # Data quality
    keys.enforce_keys,
    keys.drop_duplicate_keys,
    keys.duplicate_keys,
    keys.key_profile,
    keys.orphan_references,
    values.dictionary_checks,
    values.basket_conflicts,
    values.daily_volume_check,
    values.dataset_profile,
    feeds.line_consistency_checks,
    feeds.repeated_lines,
    feeds.store_feed_gaps,
    feeds.late_line_profile,
    # Coupon impact
    baskets.basket_summary,
    baskets.basket_value_by_coupon,
    baskets.coupon_basket_rate,
    baskets.hourly_coupon_traffic,
    baskets.coupon_impact_kpis,
    baskets.demographic_coupon_impact,
    baskets.store_week_trend,
    products.department_sales_share,
    products.department_coupon_uplift,
    products.product_hierarchy_rollup,
    products.manufacturer_coupon_cost,
    products.coupon_trial_repeat,
    products.discount_elasticity,
    households.household_value_profile,
    households.coupon_cohort_retention,
    households.return_gap_after_coupon,
    affinity.product_pair_affinity,
    affinity.product_affinity_groups,
    affinity.frequent_commodity_sets,
    estimates.approx_household_reach,
    estimates.approx_basket_quantiles,
    estimates.approx_frequent_products,
    estimates.basket_sample,
    estimates.coupon_gap_interval,
    # Campaigns
    exposure.campaign_days,
    exposure.campaign_households,
    exposure.campaign_eligibility,
    exposure.campaign_overlaps,
    exposure.active_campaigns,
    exposure.exposure_spells,
    attribution.attribute_campaigns,
    attribution.attribution_coverage,
    attribution.attribution_inflation,
    attribution.expired_coupon_use,
    attribution.shared_credit_attribution,
    attribution.campaign_removal_effect,
    campaigns.campaign_performance,
    campaigns.campaign_response_curve,
    campaigns.campaign_lift,
    campaigns.campaign_basket_halo,
    campaigns.campaign_top_products,
    campaigns.campaign_department_uptake,
    campaigns.campaign_type_audience_response,
    campaigns.campaign_fatigue,
    redemptions.redemption_coverage,
    redemptions.derived_redemptions,
    redemptions.redemption_reconciliation,
    redemptions.redemption_log_audit,
    redemptions.coupon_code_recovery,
    redemptions.coupon_code_performance,
    side_effects.campaign_sales_shift,
    side_effects.coupon_brand_switching,
    side_effects.returned_coupon_purchases,
    # Models
    propensity.campaign_response_model,
    propensity.household_lapse_model,
    propensity.infer_household_children,
    audiences.household_segments,
    audiences.lookalike_households,
    recommendations.coupon_recommendations,
    forecast.department_sales_forecast,
    weighting.balanced_control_weights,
    effects.matched_control_lift,
    effects.household_uplift_model,
]

STREAM_JOBS: list[Job] = [
    live_intake.stream_ingest_files,
    live_campaigns.stream_attribute_lines,
    live_campaigns.stream_basket_flags,
    live_campaigns.stream_campaign_responders,
    live_kpis.stream_rolling_kpis,
    live_kpis.stream_latest_day_load,
    closing.stream_close_days,
    live_households.stream_shopping_spells,
    live_households.stream_redemption_match,
]

JOBS = {job.__name__: job for job in BATCH_JOBS + STREAM_JOBS}
