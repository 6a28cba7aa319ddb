SELECT 'onboarding_audience' AS model, count(*) AS row_count, count(DISTINCT cust_acct_appl_id) AS customers
FROM {onboarding_audience}
UNION ALL SELECT 'onboarding_milestones', count(*), count(DISTINCT cust_acct_appl_id) FROM {onboarding_milestones}
UNION ALL SELECT 'onboarding_email_log', count(*), count(DISTINCT customer_id) FROM {onboarding_email_log}
UNION ALL SELECT 'golden_campaign_report', count(*), count(DISTINCT customer_id) FROM {golden_campaign_report}
UNION ALL SELECT 'travel_campaign_report', count(*), count(DISTINCT customer_id) FROM {travel_campaign_report}
UNION ALL SELECT 'rate_campaign_report', count(*), count(DISTINCT customer_id) FROM {rate_campaign_report}
