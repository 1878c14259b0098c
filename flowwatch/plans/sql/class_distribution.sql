-- Mapped rows per class, all three classes.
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
c(class_id, class_name) AS (VALUES (0, 'Normal'), (1, 'DDoS'), (2, 'Botnet'))
SELECT c.class_id::INT AS class_id, c.class_name, count(mp.rk) AS n,
       CASE WHEN (SELECT count(*) FROM mp) > 0 THEN 100.0 * count(mp.rk) / (SELECT count(*) FROM mp) ELSE 0.0 END AS share_pct
FROM c LEFT JOIN mp ON mp.class_id = c.class_id GROUP BY c.class_id, c.class_name
