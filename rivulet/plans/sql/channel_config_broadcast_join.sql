WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1),
c AS (SELECT * FROM purchase_config QUALIFY row_number() OVER (
        PARTITION BY channel ORDER BY updated_at DESC, max_purchase_path_length DESC NULLS LAST,
                                      history_purchase_times DESC NULLS LAST) = 1)
SELECT ev.event_id, ev.channel, c.max_purchase_path_length, c.history_purchase_times
FROM ev JOIN c ON ev.channel = c.channel
