WITH sized AS (
    SELECT
        campaign_code, unnest([5, 10, 20, 30, 40, 50]) AS control_percent, count(spend_up_to_date) AS members,
        avg(spend_up_to_date) AS mean_spend, stddev_samp(spend_up_to_date) AS deviation
    FROM {distinct_results}
    GROUP BY campaign_code
)
SELECT
    campaign_code, control_percent, members,
    members * control_percent // 100 AS controls,
    mean_spend,
    -- The normal distribution's quantiles at 97.5% and at 80%.
    (1.959963984540054 + 0.841621233572914) * deviation * sqrt(members / nullif(controls * (members - controls), 0))
        AS detectable_lift
FROM sized
