-- month_counts_to_documents: DuckDB statement over the tables as views.
WITH lines AS (SELECT regexp_replace(value, '\r$', '') AS line FROM comment_lines)
SELECT token AS label, CAST(count(*) AS VARCHAR) AS value FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM lines) GROUP BY token;
