-- word_count_space: DuckDB statement over the tables as views.
WITH lines AS (SELECT regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM comment_texts WHERE content IS NOT NULL)
SELECT token, count(*) AS n FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM lines) GROUP BY token;
