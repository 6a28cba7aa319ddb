SELECT cust_acct_appl_id, spend AS intl_avg_q_amt, subseg, threshold, offer
FROM {travel_tiers}
