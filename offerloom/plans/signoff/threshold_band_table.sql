WITH members AS (FROM campaign_attribute WHERE threshold IS NOT NULL)
SELECT
    campaign_code, subseg, offer,
    count(*) FILTER (threshold <= 1000) AS upto_1000,
    count(*) FILTER (threshold BETWEEN 1001 AND 1199) AS to_1199,
    count(*) FILTER (threshold BETWEEN 1200 AND 1499) AS to_1499,
    count(*) FILTER (threshold BETWEEN 1500 AND 1999) AS to_1999,
    count(*) FILTER (threshold BETWEEN 2000 AND 3000) AS to_3000,
    count(*) FILTER (threshold BETWEEN 3001 AND 4000) AS to_4000,
    count(*) FILTER (threshold BETWEEN 4001 AND 6000) AS to_6000,
    count(*) FILTER (threshold > 6000) AS over_6000
FROM (SELECT DISTINCT campaign_code, subseg FROM members WHERE subseg IS NOT NULL)
JOIN (SELECT DISTINCT campaign_code, offer FROM members WHERE offer IS NOT NULL) USING (campaign_code)
LEFT JOIN members USING (campaign_code, subseg, offer)
GROUP BY ALL
