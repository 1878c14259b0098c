-- Nine (true, predicted) cells with row percentages.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL),
c(id, name) AS (VALUES (0, 'Normal'), (1, 'DDoS'), (2, 'Botnet')),
cells AS (SELECT t.id AS true_id, t.name AS true_name, p.id AS pred_id, p.name AS pred_name,
                 (SELECT count(*) FROM l WHERE l.true_label = t.name AND l.predicted_label = p.name) AS n
          FROM c t, c p)
SELECT true_id, true_name, pred_id, pred_name, n,
       CASE WHEN sum(n) OVER (PARTITION BY true_id) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY true_id) ELSE 0.0 END AS row_pct
FROM cells
