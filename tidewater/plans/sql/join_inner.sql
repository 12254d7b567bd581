-- join_inner: DuckDB statement over the tables as views.
WITH p AS (SELECT line_id, CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM person_lines WHERE value <> ''), o AS (SELECT CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM purchase_lines WHERE value <> '')
SELECT o.key, p.payload AS person, o.payload AS order_line FROM p JOIN o ON p.key = o.key;
