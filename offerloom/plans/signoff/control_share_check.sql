SELECT
    campaign_code,
    if(campaign_code = 'rate', seg, subseg) AS stratum,
    count(*) AS n,
    count(*) FILTER (control_group = 'Y') AS controls,
    n - count(*) FILTER (control_group IN ('Y', 'N')) AS invalid,
    if(campaign_code = 'travel', 4 * n, n) // 10 AS planned,
    controls - planned AS gap,
    controls / n AS control_share
FROM campaign_attribute
WHERE campaign_code IN ('golden', 'travel', 'rate') AND NOT starts_with(customer_id, 'TEST')
GROUP BY 1, 2
