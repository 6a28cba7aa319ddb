WITH amounts AS (
    SELECT
        campaign_code, seg, control_group,
        unnest(['spend_up_to_date', 'spending_post30days', 'spending_post60days', 'spending_post90days']) AS metric,
        unnest([spend_up_to_date, spending_post30days, spending_post60days, spending_post90days]) AS amount
    FROM (SELECT DISTINCT * FROM campaign_attribute)
    WHERE NOT starts_with(customer_id, 'TEST') AND control_group IN ('N', 'Y')
)
SELECT
    campaign_code, seg, metric,
    count(amount) FILTER (control_group = 'N') AS n_treated,
    count(amount) FILTER (control_group = 'Y') AS n_control,
    avg(amount) FILTER (control_group = 'N') AS mean_treated,
    avg(amount) FILTER (control_group = 'Y') AS mean_control,
    mean_treated - mean_control AS lift,
    lift * n_treated AS incremental_spend,
    sqrt(
        var_samp(amount) FILTER (control_group = 'N') / n_treated
        + var_samp(amount) FILTER (control_group = 'Y') / n_control
    ) AS std_error
FROM amounts
GROUP BY campaign_code, seg, metric
