-- Precision, recall, F1 and support per class, with accuracy and averages.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL),
c(id, name) AS (VALUES (0, 'Normal'), (1, 'DDoS'), (2, 'Botnet')),
cells AS (SELECT t.id AS true_id, t.name AS true_name, p.id AS pred_id, p.name AS pred_name,
                 (SELECT count(*) FROM l WHERE l.true_label = t.name AND l.predicted_label = p.name) AS n
          FROM c t, c p),
k AS (SELECT c.id, c.name,
             (SELECT n FROM cells WHERE true_id = c.id AND pred_id = c.id) AS tp,
             (SELECT sum(n) FROM cells WHERE pred_id = c.id) AS pred,
             (SELECT sum(n) FROM cells WHERE true_id = c.id) AS support FROM c),
m AS (SELECT name AS row, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support, tp FROM k),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m),
s AS (SELECT sum(support) AS total, sum(tp) AS correct FROM f)
SELECT row, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', CASE WHEN total > 0 THEN correct / total ELSE 0.0 END,
       CASE WHEN total > 0 THEN correct / total ELSE 0.0 END, CASE WHEN total > 0 THEN correct / total ELSE 0.0 END, total FROM s
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0.0 END,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END, sum(support) FROM f
