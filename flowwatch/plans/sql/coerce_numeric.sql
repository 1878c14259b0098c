-- Uploaded text cells as numbers in catalog order; unusable cells are 0.
WITH u AS (SELECT DISTINCT ON (upload_id, row_no) * FROM uploaded_flows),
lv AS (SELECT * FROM (SELECT * EXCLUDE (uploaded_at, file_name, label) FROM u)
       UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (upload_id, row_no))))),
t AS (SELECT upload_id, row_no, feature, regexp_replace(cell, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM lv),
n AS (SELECT upload_id, row_no, feature,
             CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
                  WHEN lower(s) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
                  WHEN lower(s) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE
                  ELSE 0.0 END AS x FROM t)
SELECT u.upload_id, u.row_no, list(coalesce(n.x, 0.0) ORDER BY c.position) AS features
FROM u CROSS JOIN feature_catalog c
LEFT JOIN n ON n.upload_id = u.upload_id AND n.row_no = u.row_no AND n.feature = c.feature
GROUP BY u.upload_id, u.row_no
