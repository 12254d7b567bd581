-- record_write_bursts: DuckDB statement over the tables as views.
WITH r AS (SELECT node, received_at, lag(received_at) OVER (PARTITION BY node ORDER BY received_at) AS prev FROM put_requests),
s AS (SELECT node, received_at, sum(CASE WHEN prev IS NULL OR received_at - prev > INTERVAL 4 SECOND THEN 1 ELSE 0 END)
  OVER (PARTITION BY node ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS burst FROM r)
SELECT node, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS requests FROM s GROUP BY node, burst;
