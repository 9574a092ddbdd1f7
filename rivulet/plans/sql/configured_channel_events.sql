WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, channel FROM ev WHERE channel IN (SELECT channel FROM purchase_config)
