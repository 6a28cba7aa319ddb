SELECT
    campaign_code, customer_id,
    count(*) OVER customer AS dupe_count,
    count(DISTINCT control_group) FILTER (control_group IN ('Y', 'N')) OVER customer = 2 AS in_both_groups,
    seg, subseg, threshold, offer, control_group
FROM campaign_attribute
WINDOW customer AS (PARTITION BY campaign_code, customer_id)
QUALIFY dupe_count > 1
