SELECT count(bytes) AS n, avg(bytes) AS mean FROM flow_records
