WITH parsed AS (
    SELECT *,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 1) AS src_ip,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 2) AS dst_ip
    FROM netlog_lines
),
accepted AS (SELECT * FROM parsed WHERE src_ip <> ''),
links AS (
    SELECT DISTINCT least(src_ip, dst_ip) AS u, greatest(src_ip, dst_ip) AS v
    FROM accepted WHERE src_ip <> dst_ip
)
SELECT x.u AS a, x.v AS b, y.v AS c
FROM links x JOIN links y ON x.v = y.u JOIN links z ON z.u = x.u AND z.v = y.v
