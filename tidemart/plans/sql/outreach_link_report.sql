WITH g AS (SELECT domain_status_log.* FROM sales_feed WHERE domain_status_log IS NOT NULL),
l AS (SELECT outreach_link.* FROM sales_feed WHERE outreach_link IS NOT NULL),
d AS (SELECT outreach_domain.* FROM sales_feed WHERE outreach_domain IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY domain_id ORDER BY created_at)
                     - row_number() OVER (PARTITION BY domain_id, account_id ORDER BY created_at) AS island FROM g),
spells AS (SELECT domain_id, account_id, arg_min_null(old_status, created_at) AS first_status, arg_max_null(new_status, created_at) AS last_status,
                  greatest(date_diff('day', min(created_at), max(created_at)), 1) AS days_held, max(created_at) AS until
           FROM numbered GROUP BY domain_id, account_id, island),
latest AS (SELECT * FROM spells QUALIFY row_number() OVER (PARTITION BY domain_id, account_id ORDER BY until DESC) = 1),
fate AS (SELECT domain_id, bool_or(new_status = 40) AS lost, bool_or(new_status IN (32, 35)) AS rejected, count(DISTINCT account_id) AS agents
         FROM g GROUP BY domain_id)
SELECT l.link_id, l.period_id, l.period_closed, l.domain_id, d.domain, d.status_id, l.account_id, l.donor_url, l.created_at, l.deleted_at,
       s.first_status, s.last_status, s.days_held, CASE WHEN s.domain_id IS NOT NULL THEN f.lost END,
       CASE WHEN s.domain_id IS NOT NULL THEN f.rejected END, coalesce(f.agents, 0)
FROM l LEFT JOIN d USING (domain_id) LEFT JOIN latest s ON s.domain_id = l.domain_id AND s.account_id = l.account_id
LEFT JOIN fate f ON f.domain_id = l.domain_id
WHERE NOT l.period_closed OR l.period_id = (SELECT max(period_id) FROM l WHERE period_closed)
