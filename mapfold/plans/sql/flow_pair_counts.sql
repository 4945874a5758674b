SELECT src_ip, dst_ip, count(*) AS n FROM flow_records
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY src_ip, dst_ip
