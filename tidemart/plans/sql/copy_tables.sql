SELECT 'account_copy', 8, count(*) FROM account
UNION ALL SELECT 'paid_click_copy', 4, count(*) FROM session_click WHERE click_price > 0
UNION ALL SELECT 'job_posting_copy', 13, 0
UNION ALL SELECT 'current_rate_copy', 4, count(*) FROM currency_rate WHERE rate_date IS NULL
