SELECT c.crm_case.case_id, c.crm_case.account_id, c.crm_case.subject, c.crm_case.created_at,
       count(*) FILTER (WHERE a.kind = 'Email'), count(*) FILTER (WHERE a.kind = 'Call'), count(*) FILTER (WHERE a.kind = 'Task'), count(*) FILTER (WHERE a.kind = 'Visit')
FROM sales_feed c
LEFT JOIN (SELECT crm_activity.case_id AS case_id, crm_activity.kind AS kind FROM sales_feed WHERE crm_activity IS NOT NULL) a
  ON a.case_id = c.crm_case.case_id
WHERE c.crm_case IS NOT NULL
GROUP BY ALL
