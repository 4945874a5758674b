WITH parsed AS (
    SELECT *,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 1) AS src_ip,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 2) AS dst_ip
    FROM netlog_lines
),
accepted AS (SELECT * FROM parsed WHERE src_ip <> '')
SELECT collector, src_ip, dst_ip, count(*) AS n FROM accepted GROUP BY collector, src_ip, dst_ip
