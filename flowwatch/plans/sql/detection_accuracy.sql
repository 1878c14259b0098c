-- Accuracy on labelled detections, per device and overall (device_id NULL).
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL)
SELECT device_id, count(*) FILTER (WHERE predicted_label = true_label) AS correct, count(*) AS total,
       100.0 * count(*) FILTER (WHERE predicted_label = true_label) / count(*) AS accuracy_pct
FROM l GROUP BY ROLLUP (device_id)
