-- Trapezoid area under each class's ROC curve.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
l AS (SELECT * FROM d WHERE true_label IS NOT NULL),
x AS (SELECT 'Normal' AS class_name, prob_normal AS score, true_label = 'Normal' AS pos FROM l
      UNION ALL SELECT 'DDoS', prob_ddos, true_label = 'DDoS' FROM l
      UNION ALL SELECT 'Botnet', prob_botnet, true_label = 'Botnet' FROM l),
g AS (SELECT class_name, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n
      FROM x GROUP BY class_name, score),
cu AS (SELECT *, row_number() OVER w AS point_no, sum(p) OVER w AS cp, sum(n) OVER w AS cn,
              sum(p) OVER (PARTITION BY class_name) AS tp, sum(n) OVER (PARTITION BY class_name) AS tn
       FROM g WINDOW w AS (PARTITION BY class_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
pts AS (SELECT class_name, point_no, score AS threshold, CASE WHEN tn > 0 THEN cn / tn END AS fpr,
               CASE WHEN tp > 0 THEN cp / tp END AS tpr FROM cu
        UNION ALL
        SELECT class_name, 0, NULL, CASE WHEN sum(n) > 0 THEN 0.0 END, CASE WHEN sum(p) > 0 THEN 0.0 END
        FROM g GROUP BY class_name),
tr AS (SELECT class_name, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS a
       FROM pts WINDOW w AS (PARTITION BY class_name ORDER BY point_no))
SELECT class_name, sum(a) AS auc FROM tr GROUP BY class_name
