-- month_counts_by_product: DuckDB statement over the tables as views.
WITH first AS (SELECT file_name, min(arrived_at) AS arrived_at FROM comment_lines GROUP BY file_name)
SELECT product_id, trim(regexp_replace(value, '\r$', ''), ' ' || chr(9)) AS month, count(*) AS n FROM comment_lines l JOIN first USING (file_name, arrived_at)
WHERE regexp_full_match(trim(regexp_replace(value, '\r$', ''), ' ' || chr(9)), '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY product_id, month;
