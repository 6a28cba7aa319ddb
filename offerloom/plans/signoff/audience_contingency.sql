SELECT campaign_code, subseg, seg, control_group, count(member.campaign_code) AS n
FROM (SELECT DISTINCT campaign_code, subseg FROM campaign_attribute WHERE subseg IS NOT NULL)
JOIN (SELECT DISTINCT campaign_code, seg FROM campaign_attribute WHERE seg IS NOT NULL) USING (campaign_code)
JOIN (SELECT DISTINCT campaign_code, control_group FROM campaign_attribute WHERE control_group IS NOT NULL)
    USING (campaign_code)
LEFT JOIN campaign_attribute member USING (campaign_code, subseg, seg, control_group)
GROUP BY ALL
