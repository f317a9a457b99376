WITH l AS (SELECT country_id, id_account, letter_send.* FROM mail_feed WHERE letter_send IS NOT NULL),
x AS (SELECT letter_action.* FROM mail_feed WHERE letter_action IS NOT NULL),
u AS (SELECT DISTINCT country_id, id_account FROM mail_feed WHERE account_info.unsub_date IS NOT NULL),
p AS (SELECT a.country_id, a.id, a.date_add::DATE AS signup_date, a.verify_date, count(l.letter_id) > 0 AS mailed,
             coalesce(bool_or(x.kind IN ('open', 'visit')), false) AS opened, coalesce(bool_or(x.kind = 'visit'), false) AS visited,
             coalesce(bool_or(x.kind = 'apply'), false) AS applied
      FROM account a LEFT JOIN l ON l.country_id = a.country_id AND l.id_account = a.id AND l.status = 'sent' AND l.sent_at >= a.date_add
      LEFT JOIN x ON x.letter_id = l.letter_id GROUP BY ALL)
SELECT p.country_id, p.signup_date, count(*), count(verify_date), count(*) FILTER (WHERE mailed), count(*) FILTER (WHERE opened),
       count(*) FILTER (WHERE visited), count(*) FILTER (WHERE applied), count(u.id_account)
FROM p LEFT JOIN u ON u.country_id = p.country_id AND u.id_account = p.id
GROUP BY p.country_id, p.signup_date
