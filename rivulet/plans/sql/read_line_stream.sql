SELECT line AS record FROM log_lines WHERE seq < (SELECT max(seq) FROM log_lines)
