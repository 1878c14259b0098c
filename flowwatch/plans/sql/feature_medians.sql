-- Exact median of every feature that is not too sparse.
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
u AS (SELECT * FROM (SELECT * EXCLUDE (device_id, timestamp, src_ip, dst_ip, src_port, dst_port, protocol, label, s) FROM mp)
      UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rk, class_id, record_id, source_file, file_row))))),
fin AS (SELECT *, CASE WHEN value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) THEN value END AS v FROM u),
rates AS (SELECT feature, count(*) FILTER (WHERE v IS NULL) AS missing, count(*) AS rows FROM fin GROUP BY feature),
dense AS (SELECT feature FROM rates WHERE missing / rows <= 0.30),
med AS (SELECT feature, quantile_cont(v, 0.5) AS median, count(v) AS n FROM fin WHERE feature IN (SELECT feature FROM dense) GROUP BY feature)
SELECT feature, median, n FROM med
