SELECT
    subseg, offer,
    count(*) AS accounts,
    count(*) FILTER (optin_eligible = 1) AS with_optins,
    count(*) FILTER (crm_otb_amt >= 1000) AS with_headroom,
    min(threshold) AS min_threshold, max(threshold) AS max_threshold, count(*) - count(threshold) AS no_threshold,
    min(crm_otb_amt) AS min_otb, max(crm_otb_amt) AS max_otb, count(*) - count(crm_otb_amt) AS no_otb
FROM {travel_tiers}
GROUP BY ALL
