-- Per capture file verdict.
WITH e AS (SELECT *, row_number() OVER () AS rk,
             CASE WHEN s IN ('BenignTraffic') THEN 0
                  WHEN s IN ('DDoS-RSTFINFlood', 'DDoS-PSHACK_Flood', 'DDoS-SYN_Flood', 'DDoS-UDP_Flood',
                             'DDoS-TCP_Flood', 'DDoS-ICMP_Flood', 'DDoS-HTTP_Flood', 'DDoS-SlowLoris',
                             'DDoS-ICMP_Fragmentation', 'DDoS-UDP_Fragmentation', 'DDoS-ACK_Fragmentation',
                             'DoS-UDP_Flood', 'DoS-SYN_Flood', 'DoS-TCP_Flood', 'DoS-HTTP_Flood') THEN 1
                  WHEN s IN ('Mirai-greeth_flood', 'Mirai-greip_flood', 'Mirai-udpplain') THEN 2 END AS class_id
      FROM (SELECT *, regexp_replace(label, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS s
            FROM flow_records)),
mp AS (SELECT * FROM e WHERE class_id IS NOT NULL)
SELECT source_file, count(*) AS rows, count(class_id) AS mapped,
       count(*) FILTER (WHERE class_id = 0) AS normal, count(*) FILTER (WHERE class_id = 1) AS ddos,
       count(*) FILTER (WHERE class_id = 2) AS botnet, count(class_id) > 0 AS kept,
       CASE WHEN count(class_id) = 0 THEN 'no mapped rows' END AS reason
FROM e GROUP BY source_file
