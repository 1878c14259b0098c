-- Flow-log rows in device order as vectors in catalog order (NULL or NaN as 0).
WITH d AS (SELECT DISTINCT ON (flow_id) * EXCLUDE (received_at) FROM flow_log
           ORDER BY flow_id, received_at, device_id, timestamp),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, flow_id) AS flow_idx FROM d),
lv AS (SELECT * FROM (SELECT * EXCLUDE (device_id, timestamp, label) FROM o)
       UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (flow_id, flow_idx))))),
vec AS (SELECT o.device_id, o.flow_idx, o.flow_id, o.label,
               list(coalesce(CASE WHEN isnan(lv.value) THEN 0.0 ELSE lv.value END, 0.0) ORDER BY c.position) AS features
        FROM o CROSS JOIN feature_catalog c
        LEFT JOIN lv ON lv.flow_id = o.flow_id AND lv.feature = c.feature
        GROUP BY o.device_id, o.flow_idx, o.flow_id, o.label)
SELECT device_id, flow_idx, flow_id, features FROM vec
