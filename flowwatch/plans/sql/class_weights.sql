-- Balanced class weights over the cleaned flows.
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
med AS (SELECT feature, quantile_cont(v, 0.5) AS median, count(v) AS n FROM fin WHERE feature IN (SELECT feature FROM dense) GROUP BY feature),
filled AS (SELECT fin.rk, fin.class_id, fin.record_id, fin.source_file, fin.file_row, fin.feature, coalesce(fin.v, med.median) AS x
           FROM fin JOIN med ON fin.feature = med.feature),
vars AS (SELECT feature, var_samp(x) AS var FROM filled GROUP BY feature),
kept AS (SELECT feature FROM vars WHERE var IS NULL OR var >= 1e-9),
rowvec AS (SELECT rk, any_value(class_id) AS class_id, any_value(record_id) AS record_id,
                  any_value(source_file) AS source_file, any_value(file_row) AS file_row,
                  list(x ORDER BY feature) AS xs, list(feature ORDER BY feature) AS names
           FROM filled WHERE feature IN (SELECT feature FROM kept) GROUP BY rk),
cleaned AS (SELECT arg_min(record_id, (source_file, file_row, record_id)) AS record_id, class_id, xs,
                   any_value(names) AS names, count(*) AS copies
            FROM rowvec GROUP BY class_id, xs),
cl AS (SELECT c.record_id, c.class_id, c.copies, unnest(c.names) AS feature, unnest(c.xs) AS x FROM cleaned c),
pos AS (SELECT column_name AS feature, column_index AS position FROM duckdb_columns() WHERE table_name = 'flow_records'),
cy AS (SELECT cl.feature, corr(cl.x, cl.class_id) AS r, stddev_samp(cl.x) AS sx, stddev_samp(cl.class_id) AS sy FROM cl GROUP BY cl.feature),
ranking AS (SELECT cy.feature, CASE WHEN sx > 0 AND sy > 0 THEN abs(r) END AS abs_corr,
                   row_number() OVER (ORDER BY round(CASE WHEN sx > 0 AND sy > 0 THEN abs(r) END, 12) DESC NULLS LAST, pos.position) AS rank
            FROM cy JOIN pos ON pos.feature = cy.feature),
k AS (SELECT class_id, count(*) AS n FROM cleaned GROUP BY class_id)
SELECT class_id::INT AS class_id, n, (SELECT sum(n) FROM k) / ((SELECT count(*) FROM k) * n) AS weight FROM k
