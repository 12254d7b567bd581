-- redelivered_files: DuckDB statement over the tables as views.
WITH d AS (SELECT file_name, arrived_at, count(*) AS lines FROM comment_lines GROUP BY file_name, arrived_at)
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
  min(lines) AS min_lines, max(lines) AS max_lines FROM d GROUP BY file_name HAVING count(*) > 1;
