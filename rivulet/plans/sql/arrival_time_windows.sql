SELECT seq, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(received_at) // 10000000 + 1) * 10000000) AS window_end, line
FROM log_lines
