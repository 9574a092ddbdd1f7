WITH t AS (SELECT DISTINCT version_time FROM allowlist_versions),
m AS (SELECT s.*, (SELECT max(version_time) FROM t WHERE t.version_time <= s.sent_at) AS vt
      FROM sms_messages s WHERE s.msisdn IS NOT NULL)
SELECT msg_id, msisdn, sent_at AT TIME ZONE 'UTC' AS sent_at, text FROM m
WHERE EXISTS (SELECT 1 FROM allowlist_versions a WHERE a.version_time = m.vt AND a.msisdn = m.msisdn)
