WITH latest AS (
    SELECT ticket_payload.ticket_id AS ticket_id, arg_max(ticket_payload.payload, ticket_payload.polled_at)::JSON AS p
    FROM payload_feed WHERE ticket_payload IS NOT NULL GROUP BY 1),
entry AS (SELECT unnest(ticket_dictionary) FROM payload_feed WHERE ticket_dictionary IS NOT NULL),
rating AS (
    SELECT ticket_rating.ticket_id AS ticket_id, count(*) AS n,
           arg_max(ticket_rating.score, (ticket_rating.created_at, ticket_rating.rating_id)) AS score
    FROM payload_feed WHERE ticket_rating IS NOT NULL GROUP BY 1)
SELECT l.ticket_id, (p->>'status')::INT, (p->>'priority')::INT, nullif(array_to_string((p->'tags')::VARCHAR[], ', '), ''),
       ((p->>'updated_at')::TIMESTAMPTZ AT TIME ZONE 'UTC'), ((p->'stats'->>'resolved_at')::TIMESTAMPTZ AT TIME ZONE 'UTC'),
       a.entry_id, g.entry_id, c.entry_id, k.entry_id, r.entry_id, coalesce(s.n, 0), s.score
FROM latest l
LEFT JOIN entry a ON a.kind = 'agent' AND a.source_value = (p->>'responder_id')
LEFT JOIN entry g ON g.kind = 'group' AND g.source_value = (p->>'group_id')
LEFT JOIN entry c ON c.kind = 'client' AND c.source_value = (p->'custom_fields'->>'type_client')
LEFT JOIN entry k ON k.kind = 'category' AND k.source_value = (p->'custom_fields'->>'type_category') AND k.parent_id = c.entry_id
LEFT JOIN entry r ON r.kind = 'request' AND r.source_value = (p->'custom_fields'->>'type_request') AND r.parent_id = k.entry_id
LEFT JOIN rating s ON s.ticket_id = l.ticket_id
