WITH ev AS (SELECT DISTINCT ON (event_id) * FROM user_events),
found AS (SELECT *, substr(list_filter(string_split(detail, '&'), lambda f: starts_with(f, 'ref='))[1], 5) AS source FROM ev),
refs AS (SELECT * FROM found WHERE source <> '')
SELECT p.event_id, p.user_id, p.event_time, p.amount_cents, r.source, r.event_id AS ref_event_id, r.event_time AS ref_time
FROM ev p LEFT JOIN refs r ON r.user_id = p.user_id AND (r.event_time, r.event_id) <= (p.event_time, p.event_id)
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY r.event_time DESC NULLS LAST, r.event_id DESC) = 1
