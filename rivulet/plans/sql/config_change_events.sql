WITH o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(register_date) OVER w AS p_rd, lag(history_purchase_times) OVER w AS p_h,
         lag(max_purchase_path_length) OVER w AS p_m
  FROM purchase_config
  WINDOW w AS (PARTITION BY channel ORDER BY updated_at NULLS FIRST, max_purchase_path_length NULLS FIRST,
                                            history_purchase_times NULLS FIRST, register_date NULLS FIRST))
SELECT channel, updated_at AT TIME ZONE 'UTC' AS updated_at, register_date, history_purchase_times, max_purchase_path_length
FROM o
WHERE rn = 1 OR register_date IS DISTINCT FROM p_rd OR history_purchase_times IS DISTINCT FROM p_h
      OR max_purchase_path_length IS DISTINCT FROM p_m
