-- month_count_stream_job: DuckDB statement over the tables as views.
WITH lines AS (SELECT file_name, arrived_at, regexp_replace(value, '\r$', '') AS line FROM comment_lines)
SELECT file_name, arrived_at, token, count(*) AS n FROM (SELECT file_name, arrived_at, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM lines) GROUP BY file_name, arrived_at, token;
