-- person_order_join_job: DuckDB statement over the tables as views.
WITH p AS (SELECT key, payload AS person FROM (SELECT line_id, CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM person_lines WHERE value <> '')), o AS (SELECT key, payload AS order_line FROM (SELECT CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM purchase_lines WHERE value <> ''))
SELECT o.key, coalesce(p.person, 'null') || ' ,' || coalesce(string_split(o.order_line, ',')[2], 'null') || ',' || coalesce(string_split(o.order_line, ',')[1], 'null') || ' ' AS line FROM p RIGHT JOIN o ON p.key = o.key;
