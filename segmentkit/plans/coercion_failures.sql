SELECT 'orientation_score' AS "column", orientation_score AS raw, count(*) AS n
FROM retention_base
WHERE orientation_score IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(orientation_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY orientation_score
