-- Health after every detection: a clamped fold, walked row by row with a recursive query.
WITH RECURSIVE d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
st AS (SELECT *, CASE WHEN predicted_label IN ('DDoS', 'Botnet') THEN -15
                        WHEN predicted_label = 'Normal' THEN 4 ELSE 0 END AS step FROM o),
h(device_id, seq, t) AS (
  SELECT device_id, seq, least(1000, greatest(0, 1000 + step)) FROM st WHERE seq = 1
  UNION ALL
  SELECT st.device_id, st.seq, least(1000, greatest(0, h.t + st.step))
  FROM h JOIN st ON st.device_id = h.device_id AND st.seq = h.seq + 1),
hs AS (SELECT st.device_id, st.seq, st.detection_id, st.flow_ts, h.t / 10.0 AS health,
              CASE WHEN h.t > 700 THEN 'Healthy' WHEN h.t > 300 THEN 'Degraded' ELSE 'Critical' END AS band
       FROM h JOIN st ON st.device_id = h.device_id AND st.seq = h.seq)
SELECT device_id, seq, detection_id, flow_ts, health, band FROM hs
