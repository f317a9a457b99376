-- Status events: first version of a ticket and every version whose status changed.
WITH v AS (SELECT DISTINCT * FROM ticket_change),
o AS (SELECT ticket_id, updated_at, status_id, coalesce(status_updated_at, created_at) AS event_time,
             lag(status_id) OVER w AS previous_status_id, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST, polled_at NULLS FIRST, tags NULLS FIRST, status_id NULLS FIRST,
       agent_id NULLS FIRST, group_id NULLS FIRST, subject NULLS FIRST, created_at NULLS FIRST, status_updated_at NULLS FIRST,
       first_reply_at NULLS FIRST, agent_response_at NULLS FIRST, requester_response_at NULLS FIRST, is_deleted NULLS FIRST))
SELECT ticket_id, updated_at, status_id, previous_status_id, event_time
FROM o WHERE rn = 1 OR status_id IS DISTINCT FROM previous_status_id
