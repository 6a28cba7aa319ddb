SELECT
    campaign_id, campaign_name,
    max(launch_completed_dt)::DATE AS launch_date,
    lower(part[-1]) AS campaign_type,
    part[1] || '-' || coalesce(part[2], '') AS campaign_group
FROM (SELECT *, string_split(campaign_name, '_') AS part FROM launch_state)
WHERE marketing_strategy = 'SpendGet' AND marketing_program = 'Travel23'
    AND launch_status IN ('C', 'S') AND launch_type IN ('S', 'P', 'R') AND campaign_group = 'SG-ROAM23'
GROUP BY ALL
HAVING launch_date BETWEEN '2023-07-04' AND '2023-09-30'
