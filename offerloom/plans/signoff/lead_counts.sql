SELECT
    campaign_code, crm_product, seg, subseg, offer,
    count(*) AS num,
    count(*) FILTER (control_group = 'N') AS treated_num,
    count(*) FILTER (control_group = 'Y') AS control_num,
    format('{:,}', treated_num) AS num_leads,
    num / sum(num) OVER (PARTITION BY campaign_code, crm_product) AS product_share
FROM campaign_attribute
GROUP BY campaign_code, crm_product, seg, subseg, offer
