"""Query plans: each function takes (spark, data_dir) and returns a DataFrame over the named
tables in `data_dir` (sensor_lines, comment_lines, comment_texts, adjectives, person_lines,
purchase_lines, put_requests, get_requests, count_docs)."""
