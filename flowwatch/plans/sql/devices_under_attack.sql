-- Alerted attack episodes with health before and after.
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
       FROM h JOIN st ON st.device_id = h.device_id AND st.seq = h.seq),
e AS (SELECT *, predicted_label IN ('DDoS', 'Botnet') AS att,
             lag(predicted_label IN ('DDoS', 'Botnet')) OVER (PARTITION BY device_id ORDER BY seq) AS prev_att
      FROM o),
s AS (SELECT *, sum(CASE WHEN att AND NOT coalesce(prev_att, false) THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS episode_no
      FROM e),
t AS (SELECT device_id, max(seq) AS n FROM o GROUP BY device_id),
ep AS (SELECT s.device_id, episode_no, min(seq) AS first_seq, max(seq) AS last_seq,
              arg_min(flow_ts, seq) AS start_ts, arg_max(flow_ts, seq) AS end_ts,
              arg_min(predicted_label, seq) AS first_label, count(*) AS windows,
              count(*) FILTER (WHERE predicted_label = 'DDoS') AS ddos_windows,
              count(*) FILTER (WHERE predicted_label = 'Botnet') AS botnet_windows,
              max(confidence) AS max_confidence, max(seq) = any_value(t.n) AS is_open,
              count(*) FILTER (WHERE confidence >= 0.85) AS alerts
       FROM s JOIN t ON s.device_id = t.device_id WHERE att GROUP BY s.device_id, episode_no)
SELECT ep.device_id, ep.episode_no, start_ts, end_ts, first_label, ep.alerts,
       coalesce(hb.health, 100.0) AS health_before, ha.health AS health_after, is_open
FROM ep LEFT JOIN hs hb ON hb.device_id = ep.device_id AND hb.seq = ep.first_seq - 1
JOIN hs ha ON ha.device_id = ep.device_id AND ha.seq = ep.last_seq
WHERE ep.alerts > 0
