-- Equal-weight cross-entropy and accuracy on labelled detections.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL),
p AS (SELECT *, CASE true_label WHEN 'Normal' THEN prob_normal WHEN 'DDoS' THEN prob_ddos
                                WHEN 'Botnet' THEN prob_botnet END AS py FROM l)
SELECT count(*) AS rows, avg(CASE WHEN py > 0 THEN -ln(py) ELSE 'inf'::DOUBLE END) AS loss,
       count(*) FILTER (WHERE predicted_label = true_label) / count(*) AS accuracy
FROM p
