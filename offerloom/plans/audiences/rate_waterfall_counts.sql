SELECT
    'ROAM' AS crm_product, dropout_flag, count(*) AS t_num,
    (sum(count(*)) OVER (ORDER BY dropout_flag))::BIGINT AS running_total
FROM {rate_wash}
GROUP BY dropout_flag
UNION ALL
SELECT 'ROAM', 'ROAM-Total', count(*), count(*) FROM {rate_wash} HAVING count(*) > 0
