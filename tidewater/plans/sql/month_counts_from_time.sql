-- month_counts_from_time: DuckDB statement over the tables as views.
SELECT strftime(posted_at, '%Y-%m') AS month, count(*) AS n FROM comment_texts WHERE posted_at IS NOT NULL GROUP BY month;
