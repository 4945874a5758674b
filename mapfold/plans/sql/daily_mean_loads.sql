WITH trimmed AS (
    SELECT *, regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM readings
),
usable AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS x
    FROM trimmed
),
dated AS (SELECT station_id, metric, x, CAST(timezone('UTC', received_at) AS DATE) AS day FROM usable),
keys AS (SELECT station_id, metric, min(day) AS first_day FROM dated GROUP BY station_id, metric),
loads AS (SELECT day, metric, count(*) AS rows_read FROM dated GROUP BY day, metric),
loaded AS (SELECT DISTINCT day, station_id, metric, min(day) OVER (PARTITION BY station_id, metric) AS first_day FROM dated)
SELECT day, metric, rows_read,
       (SELECT count(*) FROM keys k WHERE k.metric = l.metric AND k.first_day = l.day) AS new_keys,
       (SELECT count(*) FROM loaded d WHERE d.metric = l.metric AND d.day = l.day AND d.first_day < l.day) AS known_keys,
       (SELECT count(*) FROM keys k WHERE k.metric = l.metric AND k.first_day <= l.day) AS stored_keys,
       (SELECT count(x) FROM dated d WHERE d.metric = l.metric AND d.day <= l.day) AS stored_n,
       (SELECT avg(x) FROM dated d WHERE d.metric = l.metric AND d.day <= l.day) AS stored_mean
FROM loads l
