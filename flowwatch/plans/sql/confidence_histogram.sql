-- Confidence counts per predicted class in 30 shared equal bins.
WITH d AS (SELECT DISTINCT ON (detection_id) * FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
r AS (SELECT min(confidence) AS lo, max(confidence) AS hi FROM d),
b AS (SELECT d.predicted_label AS class_name, lo, (hi - lo) / 30 AS w,
             CASE WHEN hi = lo THEN 1 ELSE least(floor((confidence - lo) / ((hi - lo) / 30)) + 1, 30) END::INT AS bin
      FROM d, r)
SELECT class_name, bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi, count(*) AS n
FROM b GROUP BY class_name, bin, lo, w
