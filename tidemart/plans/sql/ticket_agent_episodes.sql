-- Spells with one agent per ticket; a NULL agent always starts a new spell.
WITH v AS (SELECT DISTINCT * FROM ticket_change),
o AS (SELECT ticket_id, agent_id, updated_at, row_number() OVER w AS rn, lag(agent_id) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST, polled_at NULLS FIRST, tags NULLS FIRST, status_id NULLS FIRST,
       agent_id NULLS FIRST, group_id NULLS FIRST, subject NULLS FIRST, created_at NULLS FIRST, status_updated_at NULLS FIRST,
       first_reply_at NULLS FIRST, agent_response_at NULLS FIRST, requester_response_at NULLS FIRST, is_deleted NULLS FIRST)),
e AS (SELECT *, sum(CASE WHEN rn = 1 OR agent_id IS NULL OR prev IS NULL OR agent_id <> prev THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ticket_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS episode
      FROM o)
SELECT ticket_id, episode::INTEGER AS episode, any_value(agent_id) AS agent_id, min(updated_at) AS first_at,
       max(updated_at) AS last_at, count(*) AS versions
FROM e GROUP BY 1, 2
