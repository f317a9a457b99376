WITH steps AS (
    SELECT DISTINCT employer_moderation.moderation_id AS id, employer_moderation.employer_id AS employer, employer_moderation.moderation_status AS status
    FROM sales_feed WHERE employer_moderation.action_type = 3)
SELECT e.employer.employer_id, e.employer.country_code, e.employer.company_name, coalesce(e.employer.job_step, 0),
       (SELECT count(*) FROM steps s WHERE s.employer = e.employer.employer_id AND s.status = 0),
       (SELECT count(*) FROM steps s WHERE s.employer = e.employer.employer_id AND s.status = 1),
       e.employer.register_device, e.employer.moderation_status, e.employer.created_at::DATE
FROM sales_feed e WHERE e.employer IS NOT NULL
