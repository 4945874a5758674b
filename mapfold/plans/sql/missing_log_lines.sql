WITH received AS (SELECT DISTINCT collector, seq FROM netlog_numbered),
neighbors AS (SELECT *, lead(seq) OVER (PARTITION BY collector ORDER BY seq) AS following FROM received)
SELECT collector, seq + 1 AS first_seq, following - 1 AS last_seq, following - seq - 1 AS lines
FROM neighbors WHERE following > seq + 1
