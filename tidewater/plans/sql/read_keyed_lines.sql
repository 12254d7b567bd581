-- read_keyed_lines: DuckDB statement over the tables as views.
SELECT line_id, CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS payload
FROM person_lines WHERE value <> '';
