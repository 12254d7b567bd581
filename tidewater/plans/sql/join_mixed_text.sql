-- join_mixed_text: DuckDB statement over the tables as views.
WITH m AS (SELECT key, payload, CASE WHEN regexp_full_match(substr(payload, 2, 1), '[A-Z]') THEN 'person' ELSE 'order' END AS kind FROM (SELECT value, CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM (SELECT value FROM person_lines UNION ALL SELECT value FROM purchase_lines) WHERE value <> '')),
p AS (SELECT key, payload AS person FROM m WHERE kind = 'person'),
o AS (SELECT key, payload AS order_line FROM m WHERE kind = 'order')
SELECT o.key, coalesce(p.person, 'null') || ' ,' || coalesce(string_split(o.order_line, ',')[2], 'null') || ',' || coalesce(string_split(o.order_line, ',')[1], 'null') || ' ' AS line FROM p RIGHT JOIN o ON p.key = o.key;
