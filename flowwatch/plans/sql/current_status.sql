-- Latest detection per device.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
r AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS total,
             row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS rk FROM o)
SELECT device_id, seq AS last_seq, flow_ts, predicted_label, confidence, prob_normal, prob_ddos,
       prob_botnet, CASE WHEN predicted_label = 'Normal' THEN 'secure' ELSE 'threat' END AS state, total
FROM r WHERE rk = 1
