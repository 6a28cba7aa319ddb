WITH members AS (
    SELECT
        campaign_code,
        arm = 'treated' AS treated,
        during_amt::DOUBLE AS y,
        coalesce(covar_pop(before_amt, y) OVER campaign / nullif(var_pop(before_amt) OVER campaign, 0), 0) AS slope,
        y - slope * before_amt AS z
    FROM {member_spend_windows}
    WHERE arm <> 'unclear'
    WINDOW campaign AS (PARTITION BY campaign_code)
)
SELECT
    campaign_code,
    count(*) FILTER (treated) AS n_treated,
    count(*) FILTER (NOT treated) AS n_control,
    any_value(slope) AS slope,
    avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS raw_lift,
    avg(z) FILTER (treated) - avg(z) FILTER (NOT treated) AS adjusted_lift,
    sqrt(var_samp(z) FILTER (treated) / n_treated + var_samp(z) FILTER (NOT treated) / n_control) AS std_error
FROM members
GROUP BY campaign_code
