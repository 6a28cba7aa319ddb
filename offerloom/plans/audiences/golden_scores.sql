SELECT DISTINCT cust_acct_appl_id, crm_product, y_sch_no, y_sch_more_under_500, y_sch_more_over_500, y_sch_less
FROM propensity_score
WHERE year_month = '2022Nov'
    AND (score_model = 'flex' AND crm_product IN ('FLEX', 'FLEXNZ') OR score_model = 'shop' AND crm_product = 'SHOP')
