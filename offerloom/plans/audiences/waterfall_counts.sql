SELECT
    crm_product, dropout_flag, count(*) AS t_num,
    (sum(count(*)) OVER (PARTITION BY crm_product ORDER BY dropout_flag))::BIGINT AS running_total
FROM {golden_wash}
GROUP BY crm_product, dropout_flag
UNION ALL
SELECT crm_product, crm_product || '-Total', count(*), count(*) FROM {golden_wash} GROUP BY crm_product
