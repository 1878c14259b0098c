-- Each device's 120 latest detections with the monitor's log line.
WITH d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS rank FROM o)
SELECT device_id, rank, seq, detection_id, flow_ts, predicted_label, confidence,
       strftime(flow_ts AT TIME ZONE 'UTC', '%H:%M:%S') || ' | Flow #' || seq || ' | ' || predicted_label
         || ' | ' || printf('%.1f', round(confidence * 100, 1)) || '%' AS line
FROM r WHERE rank <= 120
