WITH v AS (SELECT DISTINCT version_time FROM allowlist_versions),
m AS (SELECT msg_id, msisdn, sent_at, text, max(version_time) AS version_time
      FROM sms_messages JOIN v ON version_time <= sent_at WHERE msisdn IS NOT NULL GROUP BY ALL),
k AS (SELECT * FROM m SEMI JOIN allowlist_versions USING (version_time, msisdn)),
n AS (SELECT *, row_number() OVER w AS i, lag(text) OVER w AS before FROM k WINDOW w AS (PARTITION BY msisdn ORDER BY sent_at, msg_id))
SELECT msg_id, msisdn, version_time, CASE WHEN i % 2 = 0 THEN before || '_' || text ELSE text END AS out FROM n
