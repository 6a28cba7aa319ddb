WITH names (campaign_code, subsegment, threshold_name) AS (
    VALUES
        ('golden', '1.SCH_MORE_OVER_$500', 'A. Avg Mthly + $2,000'),
        ('golden', '2.SCH_MORE_UNDER_$500', 'B. Avg Mthly + $1,000'),
        ('golden', '3.SCH_LESS', 'C. Avg Mthly + $500'),
        ('travel', '1.SCH_MORE_OVER_$500', 'A. Avg Mthly + $2,000'),
        ('travel', '2.SCH_MORE_UNDER_$500', 'B. Avg Mthly + $1,500'),
        ('travel', '3.SCH_LESS', 'C. Avg Mthly + $1,200'),
        ('travel', '4.SCH_INACTIVE', 'D. $1,000'),
        ('rate', 'IR', '1.99% IR TILL 11SEP'),
        ('rate', 'IF3', 'INTEREST FREE 3 MONTHS TILL 11JUN'),
        ('rate', 'IF6', 'INTEREST FREE 6 MONTHS TILL 11SEP')
)
SELECT
    campaign_code, subsegment, offer, threshold_name,
    count(*) OVER (PARTITION BY campaign_code, subsegment) AS offers
FROM (
    SELECT DISTINCT campaign_code, if(campaign_code = 'rate', seg, subseg) AS subsegment, offer
    FROM campaign_attribute
)
LEFT JOIN names USING (campaign_code, subsegment)
WHERE campaign_code IN ('golden', 'travel', 'rate')
