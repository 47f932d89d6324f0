SELECT channel, count(*) AS n FROM retention_base
WHERE channel IS NOT NULL
  AND channel NOT IN ('Face 2 Face', 'Inbound', 'Online', 'Online Partners', 'Outbound', 'Retail')
GROUP BY channel
