-- Canned incident report per accepted alert.
WITH RECURSIVE d AS (SELECT DISTINCT ON (detection_id) detection_id, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label FROM detections
           ORDER BY detection_id, received_at, device_id, flow_ts, predicted_label, confidence, prob_normal, prob_ddos, prob_botnet, true_label NULLS FIRST),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY flow_ts, detection_id) AS seq FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS k FROM o
      WHERE predicted_label IN ('DDoS', 'Botnet') AND confidence >= 0.90),
g(device_id, k, ok, l_label, l_seq, l_ts) AS (
  SELECT device_id, k, true, predicted_label, seq, flow_ts FROM c WHERE k = 1
  UNION ALL
  SELECT device_id, k, ok, CASE WHEN ok THEN lab ELSE l_label END, CASE WHEN ok THEN s ELSE l_seq END,
         CASE WHEN ok THEN ts ELSE l_ts END
  FROM (SELECT c.device_id, c.k, c.predicted_label AS lab, c.seq AS s, c.flow_ts AS ts,
               g.l_label, g.l_seq, g.l_ts,
               (c.flow_ts >= g.l_ts + INTERVAL 20 SECOND
                AND (c.predicted_label <> g.l_label OR c.seq >= g.l_seq + 20)) AS ok
        FROM g JOIN c ON c.device_id = g.device_id AND c.k = g.k + 1)),
gate AS (SELECT c.device_id, c.seq, c.detection_id, c.flow_ts, c.predicted_label AS label, c.confidence,
                c.prob_normal, c.prob_ddos, c.prob_botnet, g.ok AS accepted,
                CASE WHEN g.ok THEN sum(CASE WHEN g.ok THEN 1 ELSE 0 END)
                     OVER (PARTITION BY c.device_id ORDER BY c.seq ROWS UNBOUNDED PRECEDING) END AS report_no
         FROM c JOIN g ON c.device_id = g.device_id AND c.k = g.k),
p AS (SELECT gate.*, coalesce(t.class_name, 'DDoS') AS pk FROM gate
      LEFT JOIN threat_profiles t ON t.class_name = gate.label WHERE accepted)
SELECT p.device_id, p.report_no, p.label AS attack_type, t.severity,
       'Assessment: ' || t.description || chr(10) || 'Severity: ' || t.severity || chr(10) || 'Actions:' || chr(10)
       || array_to_string(list_transform(t.actions, lambda x, i: i || '. ' || x), chr(10)) || chr(10)
       || 'Recommendations:' || chr(10)
       || array_to_string(list_transform(t.recommendations, lambda x: '- ' || x), chr(10)) AS report
FROM p JOIN threat_profiles t ON t.class_name = p.pk
