WITH a AS (SELECT crm_account.* FROM sales_feed WHERE crm_account IS NOT NULL),
o AS (SELECT crm_opportunity.* FROM sales_feed WHERE crm_opportunity IS NOT NULL),
c AS (SELECT crm_case.* FROM sales_feed WHERE crm_case IS NOT NULL),
t AS (SELECT crm_activity.* FROM sales_feed WHERE crm_activity IS NOT NULL)
SELECT a.account_id, a.name, a.owner_name, a.country_code,
       (SELECT count(*) FROM o WHERE o.account_id = a.account_id), (SELECT count(*) FROM c WHERE c.account_id = a.account_id),
       count(t.activity_id), count(*) FILTER (WHERE t.status = 'Finished'), max(t.started_at) FILTER (WHERE t.status = 'Finished')
FROM a LEFT JOIN t ON t.opportunity_id IN (SELECT opportunity_id FROM o WHERE o.account_id = a.account_id)
                   OR t.case_id IN (SELECT case_id FROM c WHERE c.account_id = a.account_id)
GROUP BY ALL
