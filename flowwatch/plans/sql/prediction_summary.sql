-- Per device and predicted class: count, share and mean confidence.
WITH d AS (SELECT DISTINCT ON (detection_id) * FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
c(class_name) AS (VALUES ('Normal'), ('DDoS'), ('Botnet')),
dev AS (SELECT device_id, count(*) AS total FROM d GROUP BY device_id)
SELECT dev.device_id, c.class_name, count(d.detection_id) AS n, 100.0 * count(d.detection_id) / dev.total AS share_pct,
       avg(d.confidence) AS mean_confidence, dev.total
FROM dev CROSS JOIN c LEFT JOIN d ON d.device_id = dev.device_id AND d.predicted_label = c.class_name
GROUP BY dev.device_id, c.class_name, dev.total
