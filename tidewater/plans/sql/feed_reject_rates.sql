-- feed_reject_rates: DuckDB statement over the tables as views.
WITH split_lines AS (
  SELECT received_at, feed, value, string_split(value, ',') AS f FROM sensor_lines
),
typed AS (
  SELECT received_at, feed, value, len(f) AS n_fields, f[1] AS time,
    CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS station_id,
    CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS pm2_5,
    CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS pm10,
    CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS so2,
    CASE WHEN regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS co,
    CASE WHEN regexp_full_match(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS no2,
    CASE WHEN regexp_full_match(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS o3
  FROM split_lines
),
parsed AS (
  SELECT *, CASE WHEN value IS NULL OR n_fields < 8 THEN 'too_few_fields'
    WHEN station_id IS NULL OR pm2_5 IS NULL OR pm10 IS NULL OR so2 IS NULL OR co IS NULL OR no2 IS NULL OR o3 IS NULL THEN 'bad_integer' END AS reason
  FROM typed
),
readings AS (
  SELECT received_at, feed, time, station_id, pm2_5, pm10, so2, co, no2, o3 FROM parsed WHERE reason IS NULL
)
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
  count(*) FILTER (WHERE reason = 'bad_integer') AS bad_integer,
  CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS DOUBLE) / count(*) AS rejected_share
FROM parsed GROUP BY feed;
