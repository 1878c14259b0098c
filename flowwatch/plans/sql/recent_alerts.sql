-- Each device's 25 latest alerts.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
a AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS alert_no,
             row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS rank
      FROM o WHERE predicted_label IN ('DDoS', 'Botnet') AND confidence >= 0.85)
SELECT device_id, rank, alert_no, seq, detection_id, flow_ts, predicted_label AS label,
       round(confidence * 100, 1) AS confidence_pct
FROM a WHERE rank <= 25
