WITH members AS (
    SELECT *, try_cast(campaign_start_date AS DATE) AS first_day, try_cast(campaign_end_date AS DATE) AS last_day
    FROM campaign_attribute
)
SELECT
    campaign_code,
    count(*) AS row_count,
    row_count - count(seg) AS no_seg,
    row_count - count(subseg) AS no_subseg,
    row_count - count(threshold) AS no_threshold,
    min(threshold) AS min_threshold,
    max(threshold) AS max_threshold,
    count(*) FILTER (threshold > 6000 OR threshold % 100 <> 0) AS bad_threshold,
    row_count - count(*) FILTER (
        strftime(first_day, '%Y-%m-%d') = campaign_start_date
        AND strftime(last_day, '%Y-%m-%d') = campaign_end_date
        AND first_day <= last_day
    ) AS bad_dates,
    min(crm_otb_amt) AS min_otb,
    max(crm_otb_amt) AS max_otb,
    row_count - count(crm_otb_amt) AS no_otb,
    count(*) FILTER (crm_otb_amt < 1000) AS otb_under_1000
FROM members
LEFT JOIN account_card ON customer_id = cust_acct_appl_id
GROUP BY campaign_code
