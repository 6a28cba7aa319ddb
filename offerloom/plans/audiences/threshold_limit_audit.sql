WITH flagged AS (
    SELECT
        subseg,
        CASE
            WHEN raw_threshold > creditlimit THEN 'threshold > Cl'
            WHEN raw_threshold > 6000 THEN 'Spend threshold > 6000'
        END AS creditlimit_flag,
        count(*) AS n
    FROM {golden_offers}
    WHERE subseg <> '4.SCH_INACTIVE'
    GROUP BY ALL
)
SELECT subseg, creditlimit_flag, coalesce(n, 0) AS n
FROM (
    SELECT DISTINCT subseg, unnest((SELECT list(DISTINCT creditlimit_flag) FROM flagged)) AS creditlimit_flag
    FROM flagged
)
LEFT JOIN flagged USING (subseg, creditlimit_flag)
WHERE creditlimit_flag IS NOT NULL
