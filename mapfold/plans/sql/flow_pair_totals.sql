WITH f AS (SELECT src_ip, dst_ip FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)
SELECT count(*) AS flows,
       (SELECT count(*) FROM (SELECT DISTINCT src_ip, dst_ip FROM f)) AS directed_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT least(src_ip, dst_ip), greatest(src_ip, dst_ip) FROM f)) AS undirected_pairs
FROM f
