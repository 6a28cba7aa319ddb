SELECT
    campaign_code, subseg, threshold_range,
    count(*) AS num,
    num / sum(num) OVER (PARTITION BY campaign_code, subseg) AS share
FROM campaign_attribute
LEFT JOIN (
    VALUES (-2147483648, 1000, '$1000'), (1001, 1199, '$1001-$1199'), (1200, 1499, '$1200-$1499'),
        (1500, 1999, '$1500-$2000'), (2000, 3000, '$2001-$3000'), (3001, 4000, '$3001-$4000'),
        (4001, 6000, '$4001-$6000'), (6001, 2147483647, '$6000+')
) bands (lowest, highest, threshold_range) ON threshold BETWEEN lowest AND highest
WHERE campaign_code IN ('golden', 'travel')
GROUP BY campaign_code, subseg, threshold_range
