-- split_by_kind: DuckDB statement over the tables as views.
SELECT value, key, payload, CASE WHEN regexp_full_match(substr(payload, 2, 1), '[A-Z]') THEN 'person' ELSE 'order' END AS kind FROM (SELECT value, CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM (SELECT value FROM person_lines UNION ALL SELECT value FROM purchase_lines) WHERE value <> '');
