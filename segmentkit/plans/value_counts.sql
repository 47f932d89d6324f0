SELECT "column", level, n, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, level) AS INTEGER) AS rank FROM (
  SELECT 'brand_id' AS "column", brand_id AS level, count(*) AS n FROM retention_base WHERE brand_id IS NOT NULL GROUP BY brand_id
  UNION ALL
  SELECT 'channel' AS "column", channel AS level, count(*) AS n FROM retention_base WHERE channel IS NOT NULL GROUP BY channel
  UNION ALL
  SELECT 'edm_prov' AS "column", edm_prov AS level, count(*) AS n FROM retention_base WHERE edm_prov IS NOT NULL GROUP BY edm_prov
  UNION ALL
  SELECT 'edm_hh_4geotyp' AS "column", edm_hh_4geotyp AS level, count(*) AS n FROM retention_base WHERE edm_hh_4geotyp IS NOT NULL GROUP BY edm_hh_4geotyp
  UNION ALL
  SELECT 'edm_hh_lvnsfs2' AS "column", edm_hh_lvnsfs2 AS level, count(*) AS n FROM retention_base WHERE edm_hh_lvnsfs2 IS NOT NULL GROUP BY edm_hh_lvnsfs2
  UNION ALL
  SELECT 'edm_hh_opleid2' AS "column", edm_hh_opleid2 AS level, count(*) AS n FROM retention_base WHERE edm_hh_opleid2 IS NOT NULL GROUP BY edm_hh_opleid2
  UNION ALL
  SELECT 'edm_hh_functie' AS "column", edm_hh_functie AS level, count(*) AS n FROM retention_base WHERE edm_hh_functie IS NOT NULL GROUP BY edm_hh_functie
  UNION ALL
  SELECT 'edm_hh_wontyp2' AS "column", edm_hh_wontyp2 AS level, count(*) AS n FROM retention_base WHERE edm_hh_wontyp2 IS NOT NULL GROUP BY edm_hh_wontyp2
  UNION ALL
  SELECT 'edm_hh_won_eig' AS "column", edm_hh_won_eig AS level, count(*) AS n FROM retention_base WHERE edm_hh_won_eig IS NOT NULL GROUP BY edm_hh_won_eig
  UNION ALL
  SELECT 'edm_hh_zp_aanw' AS "column", edm_hh_zp_aanw AS level, count(*) AS n FROM retention_base WHERE edm_hh_zp_aanw IS NOT NULL GROUP BY edm_hh_zp_aanw
  UNION ALL
  SELECT 'edm_hh_e_type' AS "column", edm_hh_e_type AS level, count(*) AS n FROM retention_base WHERE edm_hh_e_type IS NOT NULL GROUP BY edm_hh_e_type
  UNION ALL
  SELECT 'edm_hh_bs_srt' AS "column", edm_hh_bs_srt AS level, count(*) AS n FROM retention_base WHERE edm_hh_bs_srt IS NOT NULL GROUP BY edm_hh_bs_srt
  UNION ALL
  SELECT 'edm_hh_fintype' AS "column", edm_hh_fintype AS level, count(*) AS n FROM retention_base WHERE edm_hh_fintype IS NOT NULL GROUP BY edm_hh_fintype
)
