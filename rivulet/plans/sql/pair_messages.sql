WITH o AS (
  SELECT msg_id, msisdn, text,
         row_number() OVER (PARTITION BY msisdn ORDER BY sent_at, msg_id) AS pos,
         lag(text) OVER (PARTITION BY msisdn ORDER BY sent_at, msg_id) AS prev
  FROM sms_messages WHERE msisdn IS NOT NULL)
SELECT msg_id, msisdn, CASE WHEN pos % 2 = 0 THEN prev || '_' || text ELSE text END AS out FROM o
