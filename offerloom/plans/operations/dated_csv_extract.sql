SELECT * FROM account_details
