WITH trimmed AS (
    SELECT *, regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM readings
),
usable AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) END AS x
    FROM trimmed
)
SELECT s.region, u.metric, count(u.x) AS n, avg(u.x) AS mean
FROM usable u LEFT JOIN stations s ON s.station_id = u.station_id GROUP BY s.region, u.metric
