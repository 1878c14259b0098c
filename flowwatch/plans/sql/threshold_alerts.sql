-- Confident attack detections numbered per device in event order.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
a AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS alert_no
      FROM o WHERE predicted_label IN ('DDoS', 'Botnet') AND confidence >= 0.85)
SELECT device_id, seq, alert_no, detection_id, flow_ts, predicted_label AS label,
       round(confidence * 100, 1) AS confidence_pct, round(prob_normal * 100, 1) AS p_normal,
       round(prob_ddos * 100, 1) AS p_ddos, round(prob_botnet * 100, 1) AS p_botnet, 'attack' AS phase
FROM a
