SELECT line FROM log_lines
