SELECT DISTINCT
    campaign_id, campaign_name,
    rtrim(format('{}_{} {} {}', part[3], part[4], part[5], part[6]), ' ') AS campaign_group
FROM (SELECT *, string_split(campaign_name || '______', '_') AS part FROM launch_state)
WHERE marketing_strategy = 'Onboarding' AND marketing_program = 'Lifecycle'
    AND launch_status IN ('C', 'S') AND launch_type IN ('S', 'P', 'R')
