WITH parsed AS (
    SELECT *,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 1) AS src_ip,
           regexp_extract(line, '^[ \t\n\x0B\f\r]*((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})[ \t\n\x0B\f\r]+((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3})(?:[ \t\n\x0B\f\r]|\z)', 2) AS dst_ip
    FROM netlog_lines
),
accepted AS (SELECT * FROM parsed WHERE src_ip <> ''),
day_pairs AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, src_ip, dst_ip, count(*) AS n
    FROM accepted GROUP BY ALL
),
per_source AS (SELECT day, src_ip, count(*) AS peers, sum(n) AS lines FROM day_pairs GROUP BY day, src_ip),
per_day AS (SELECT day, count(DISTINCT dst_ip) AS destinations FROM day_pairs GROUP BY day)
SELECT s.day, s.src_ip, s.peers, CAST(s.lines AS BIGINT) AS lines, s.peers / d.destinations AS share
FROM per_source s JOIN per_day d USING (day)
WHERE s.peers / d.destinations >= 0.05
