-- Cumulative per-class counts and shares after every detection.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
r AS (SELECT *,
        sum(CASE WHEN predicted_label = 'Normal' THEN 1 ELSE 0 END) OVER w AS n_normal,
        sum(CASE WHEN predicted_label = 'DDoS' THEN 1 ELSE 0 END) OVER w AS n_ddos,
        sum(CASE WHEN predicted_label = 'Botnet' THEN 1 ELSE 0 END) OVER w AS n_botnet
      FROM o WINDOW w AS (PARTITION BY device_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT device_id, seq, detection_id, n_normal, n_ddos, n_botnet, seq AS total,
       n_normal / seq AS share_normal, n_ddos / seq AS share_ddos, n_botnet / seq AS share_botnet
FROM r
