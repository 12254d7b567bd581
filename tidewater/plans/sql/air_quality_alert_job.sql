-- air_quality_alert_job: DuckDB statement over the tables as views.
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
readings AS (
  SELECT received_at, feed, time, station_id, pm2_5, pm10, so2, co, no2, o3 FROM typed
  WHERE value IS NOT NULL AND n_fields >= 8 AND station_id IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND so2 IS NOT NULL AND co IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL
),
alerts AS (
  SELECT received_at, feed, time, station_id, 'PM2.5' AS metric, pm2_5 AS value FROM readings WHERE station_id <> 0 AND pm2_5 >= 150
  UNION ALL
  SELECT received_at, feed, time, station_id, 'PM10' AS metric, pm10 AS value FROM readings WHERE station_id <> 0 AND pm10 >= 350
  UNION ALL
  SELECT received_at, feed, time, station_id, 'SO2' AS metric, so2 AS value FROM readings WHERE station_id <> 0 AND so2 >= 800
  UNION ALL
  SELECT received_at, feed, time, station_id, 'CO' AS metric, co AS value FROM readings WHERE station_id <> 0 AND co >= 60
  UNION ALL
  SELECT received_at, feed, time, station_id, 'NO2' AS metric, no2 AS value FROM readings WHERE station_id <> 0 AND no2 >= 1200
  UNION ALL
  SELECT received_at, feed, time, station_id, 'O3' AS metric, o3 AS value FROM readings WHERE station_id <> 0 AND o3 >= 400
)
SELECT time, station_id, metric, value, concat_ws(' | ', time, CAST(station_id AS VARCHAR), metric, CAST(value AS VARCHAR)) AS line FROM alerts;
