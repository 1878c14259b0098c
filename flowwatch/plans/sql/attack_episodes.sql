-- Maximal runs of consecutive attack predictions per device.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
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
SELECT device_id, episode_no, first_seq, last_seq, start_ts, end_ts, first_label, windows,
       ddos_windows, botnet_windows, max_confidence, is_open
FROM ep
