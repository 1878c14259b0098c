-- Each detection tagged alert, restored or routine.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
p AS (SELECT *, lag(predicted_label) OVER (PARTITION BY device_id ORDER BY seq) AS prev FROM o)
SELECT device_id, seq, detection_id, flow_ts, predicted_label, confidence,
       CASE WHEN predicted_label IN ('DDoS', 'Botnet') AND confidence >= 0.85 THEN 'alert'
            WHEN predicted_label = 'Normal' AND prev IN ('DDoS', 'Botnet') THEN 'restored'
            ELSE 'routine' END AS status
FROM p
