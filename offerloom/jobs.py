"""Registry of jobs that can be run by name, grouped by subject area."""

from offerloom.models import propensity, response, segments
from offerloom.plans.audiences import marketable, publication, splits, targeting
from offerloom.plans.engagement import dashboards, reports
from offerloom.plans.measurement import accounting, lift, outcomes, planning
from offerloom.plans.onboarding import analyses, daily
from offerloom.plans.operations import daily_run, loads, outbox, release
from offerloom.plans.signoff import integrity, launch, volumes
from offerloom.plans.spend import distributions, measures
from offerloom.streaming import email_events, members

JOB_GROUPS = {
    "Audiences": (
        publication.golden_audience,
        publication.travel_audience,
        publication.rate_audience,
        publication.configured_campaign_audience,
        marketable.wash_flags,
        marketable.marketable_base,
        marketable.golden_wash,
        marketable.travel_wash,
        marketable.rate_wash,
        marketable.waterfall_counts,
        marketable.travel_waterfall_counts,
        marketable.rate_waterfall_counts,
        marketable.wash_rule_overlap,
        targeting.golden_scores,
        targeting.golden_offers,
        targeting.travel_offers,
        targeting.threshold_limit_audit,
        targeting.travel_limit_audit,
        targeting.travel_tier_profile,
        targeting.propensity_ranking,
        splits.stratified_control_group,
        splits.hash_control_group,
        splits.seed_rows,
        splits.seed_coverage,
        splits.audience_top_up,
    ),
    "Spend": (
        measures.trailing_spend,
        measures.quarterly_international_spend,
        measures.transaction_features,
        measures.international_spend_cube,
        distributions.approx_spend_quantiles,
        distributions.approx_frequent_merchants,
        distributions.spend_tier_migration,
        distributions.score_decile_response,
    ),
    "Sign-off": (
        launch.audience_signoff,
        launch.dealer_arm_check,
        volumes.audience_contingency,
        volumes.threshold_band_table,
        volumes.threshold_band_shares,
        volumes.lead_counts,
        volumes.consent_flag_check,
        volumes.optin_reconciliation,
        integrity.duplicate_customers,
        integrity.audience_value_checks,
        integrity.control_share_check,
        integrity.audience_overlap,
        integrity.customer_identity_groups,
    ),
    "Onboarding": (
        daily.onboarding_audience,
        daily.onboarding_milestones,
        daily.onboarding_email_log,
        daily.onboarding_accounts,
        daily.onboarding_campaigns,
        daily.onboarding_flag_changes,
        analyses.approved_merchant_coverage,
        analyses.onboarding_task_mix,
        analyses.onboarding_cohort_curves,
        analyses.onboarding_holdout_lift,
        analyses.onboarding_email_funnel,
        analyses.onboarding_welcome_timing,
        analyses.onboarding_click_followthrough,
    ),
    "Engagement": (
        reports.golden_campaign_report,
        reports.travel_campaign_report,
        reports.rate_campaign_report,
        reports.campaign_report,
        reports.engagement_long,
        reports.travel_launches,
        reports.segment_labels,
        dashboards.campaign_funnel,
        dashboards.days_to_activation_curve,
        dashboards.treatment_dropoff,
        dashboards.email_campaign_rates,
        dashboards.contact_pressure,
        dashboards.approx_campaign_reach,
    ),
    "Measurement": (
        lift.campaign_lift,
        lift.arm_lift,
        lift.lift_bootstrap_interval,
        outcomes.member_spend_windows,
        outcomes.member_outcomes,
        lift.control_balance,
        lift.baseline_adjusted_lift,
        lift.control_reweighting,
        planning.control_size_plan,
        planning.threshold_attainment,
        planning.reward_return,
        accounting.reward_cost,
        accounting.control_contamination,
        accounting.sends_after_optout,
        accounting.click_purchase_attribution,
    ),
    "Operations": (
        daily_run.daily_model_run,
        daily_run.configured_campaign_report,
        outbox.dated_csv_extract,
        outbox.resend_extract,
        loads.load_email_feed,
        loads.monthly_spend_upsert,
        loads.contact_history_upsert,
        release.release_checks,
    ),
    "Streams": (
        email_events.stream_first_touch,
        email_events.stream_daily_email_counts,
        email_events.stream_send_to_open,
        email_events.stream_suppression_list,
        members.stream_offer_progress,
        members.stream_onboarding_spend,
        members.stream_campaign_activations,
    ),
    "Models": (
        propensity.spend_propensity_model,
        response.offer_activation_model,
        response.offer_uplift_model,
        segments.spender_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
