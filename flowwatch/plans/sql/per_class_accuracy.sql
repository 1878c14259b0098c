-- Recall and support per true class.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL),
c(class_id, class_name) AS (VALUES (0, 'Normal'), (1, 'DDoS'), (2, 'Botnet'))
SELECT class_id, class_name, count(l.detection_id) AS support,
       count(*) FILTER (WHERE l.predicted_label = l.true_label) AS correct,
       CASE WHEN count(l.detection_id) > 0
            THEN count(*) FILTER (WHERE l.predicted_label = l.true_label) / count(l.detection_id) END AS recall
FROM c LEFT JOIN l ON l.true_label = c.class_name GROUP BY class_id, class_name
