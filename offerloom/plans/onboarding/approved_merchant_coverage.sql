SELECT
    *,
    coalesce(originating_merchant IN ('Brindlewick', 'Quorvale', 'Oakenmere', 'Lumavox', 'Vexley''s'), false)
        AS approved,
    row_number() OVER largest_first AS position,
    accounts / sum(accounts) OVER () AS share,
    sum(accounts) OVER largest_first / sum(accounts) OVER () AS cumulative_share
FROM (
    SELECT top_dealer_name.replace('NZ ', '').replace(' NZ', '') AS originating_merchant, count(*) AS accounts
    FROM account_card
    WHERE application_channel = 'Merchant'
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY accounts DESC, originating_merchant NULLS LAST)
