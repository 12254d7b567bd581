-- vocabulary_counts: DuckDB statement over the tables as views.
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM comment_texts) WHERE word IN (SELECT word FROM adjectives) GROUP BY word;
