SELECT a.country_id, a.id_account,
       string_agg(a.t.id_test || ':' || a.t.id_group || ',', '' ORDER BY a.t.id_test DESC) AS account_tests,
       CASE WHEN DATE '2024-02-15' - any_value(c.added) <= 7 THEN 'new'
            WHEN DATE '2024-02-15' - any_value(c.added) <= 29 THEN '8-29 days' ELSE '30+ days' END AS account_age,
       CASE WHEN DATE '2024-02-15' - any_value(i.visited) <= 7 THEN 'active last 7days'
            WHEN DATE '2024-02-15' - any_value(i.visited) <= 29 THEN 'active last 8-29days' ELSE 'active 30+ days' END AS account_active
FROM (SELECT country_id, id_account, email_assignment AS t,
             row_number() OVER (PARTITION BY country_id, id_account ORDER BY email_assignment.id_test DESC) AS place
      FROM mail_feed
      WHERE email_assignment IS NOT NULL AND email_assignment.start_date <= DATE '2024-02-15'
        AND coalesce(email_assignment.stop_date, DATE '9999-01-01') >= DATE '2024-02-15') a
JOIN (SELECT country_id, id, min(date_add)::DATE AS added FROM account GROUP BY ALL) c ON c.country_id = a.country_id AND c.id = a.id_account
LEFT JOIN (SELECT country_id, id_account, max(account_info.last_visit_date) AS visited FROM mail_feed
           WHERE account_info IS NOT NULL GROUP BY ALL) i ON i.country_id = a.country_id AND i.id_account = a.id_account
WHERE a.place <= 7
GROUP BY a.country_id, a.id_account
