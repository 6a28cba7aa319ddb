SELECT
    row_number() OVER (
        ORDER BY y_sch_more_over_500 DESC, y_sch_more_under_500 DESC, y_sch_less DESC, y_sch_no DESC, cust_acct_appl_id
    ) AS position,
    cust_acct_appl_id, y_sch_more_over_500, y_sch_more_under_500, y_sch_less, y_sch_no
FROM {golden_wash}
LEFT JOIN (
    SELECT
        cust_acct_appl_id,
        nullif(y_sch_more_over_500, 'NaN') AS y_sch_more_over_500,
        nullif(y_sch_more_under_500, 'NaN') AS y_sch_more_under_500,
        nullif(y_sch_less, 'NaN') AS y_sch_less,
        nullif(y_sch_no, 'NaN') AS y_sch_no
    FROM {golden_scores}
) USING (cust_acct_appl_id)
WHERE dropout_flag LIKE 'Total %'
