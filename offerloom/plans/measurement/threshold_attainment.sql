SELECT
    campaign_code,
    CASE
        WHEN threshold > 6000 THEN '$6000+'
        WHEN threshold > 4000 THEN '$4001-$6000'
        WHEN threshold > 3000 THEN '$3001-$4000'
        WHEN threshold >= 2000 THEN '$2001-$3000'
        WHEN threshold >= 1500 THEN '$1500-$2000'
        WHEN threshold >= 1200 THEN '$1200-$1499'
        WHEN threshold > 1000 THEN '$1001-$1199'
        ELSE '$1000'
    END AS threshold_range,
    count(*) FILTER (control_group = 'N') AS n_treated,
    count(*) FILTER (control_group = 'Y') AS n_control,
    count(*) FILTER (control_group = 'N' AND spend_up_to_date >= threshold) / nullif(n_treated, 0) AS treated_rate,
    count(*) FILTER (control_group = 'Y' AND spend_up_to_date >= threshold) / nullif(n_control, 0) AS control_rate,
    treated_rate - control_rate AS lift
FROM {distinct_results}
WHERE threshold IS NOT NULL AND spend_up_to_date IS NOT NULL
GROUP BY campaign_code, threshold_range
