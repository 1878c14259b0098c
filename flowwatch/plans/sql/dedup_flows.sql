-- Groups of mapped flows equal on class and all raw features; first row's id and group size.
WITH e AS (SELECT *, row_number() OVER () AS rk,
             CASE WHEN s IN ('BenignTraffic') THEN 0
                  WHEN s IN ('DDoS-RSTFINFlood', 'DDoS-PSHACK_Flood', 'DDoS-SYN_Flood', 'DDoS-UDP_Flood',
                             'DDoS-TCP_Flood', 'DDoS-ICMP_Flood', 'DDoS-HTTP_Flood', 'DDoS-SlowLoris',
                             'DDoS-ICMP_Fragmentation', 'DDoS-UDP_Fragmentation', 'DDoS-ACK_Fragmentation',
                             'DoS-UDP_Flood', 'DoS-SYN_Flood', 'DoS-TCP_Flood', 'DoS-HTTP_Flood') THEN 1
                  WHEN s IN ('Mirai-greeth_flood', 'Mirai-greip_flood', 'Mirai-udpplain') THEN 2 END AS class_id
      FROM (SELECT *, regexp_replace(label, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS s
            FROM flow_records)),
mp AS (SELECT * FROM e WHERE class_id IS NOT NULL),
g AS (SELECT COLUMNS(* EXCLUDE (device_id, timestamp, src_ip, dst_ip, src_port, dst_port, protocol,
                                  label, s, rk, record_id, source_file, file_row)),
             arg_min(record_id, (source_file, file_row, record_id)) AS kept_id, count(*) AS copies
      FROM mp GROUP BY ALL)
SELECT kept_id AS record_id, copies FROM g
