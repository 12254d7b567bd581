-- word_count_by_product: DuckDB statement over the tables as views.
SELECT product_id, word, count(*) AS n FROM (SELECT product_id, unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM comment_texts) GROUP BY product_id, word;
