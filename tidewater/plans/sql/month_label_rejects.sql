-- month_label_rejects: DuckDB statement over the tables as views.
SELECT line_id, file_name, value FROM comment_lines WHERE NOT regexp_full_match(trim(regexp_replace(value, '\r$', ''), ' ' || chr(9)), '[0-9]{4}-(0[1-9]|1[0-2])');
