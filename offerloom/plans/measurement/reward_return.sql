SELECT costs.*, incremental_spend, incremental_spend / nullif(cost, 0) AS spend_per_cost
FROM (
    SELECT campaign_code, subseg, sum(rewarded)::BIGINT AS rewarded, sum(cost)::BIGINT AS cost
    FROM {reward_cost}
    GROUP BY ALL
) costs
JOIN {campaign_lift} lifts
    ON lifts.campaign_code = costs.campaign_code AND lifts.subseg IS NOT DISTINCT FROM costs.subseg
WHERE metric = 'spend_up_to_date'
