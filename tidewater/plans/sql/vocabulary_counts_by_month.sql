-- vocabulary_counts_by_month: DuckDB statement over the tables as views.
SELECT month, word, count(*) AS n FROM (SELECT strftime(posted_at, '%Y-%m') AS month, unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word
  FROM comment_texts WHERE posted_at IS NOT NULL AND content IS NOT NULL)
WHERE word IN (SELECT word FROM adjectives) GROUP BY month, word;
