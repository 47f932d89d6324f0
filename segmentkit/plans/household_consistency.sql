SELECT household_id, customers, rows, conflicts FROM (
  SELECT household_id, count(DISTINCT customer_number) AS customers, count(*) AS rows,
         list_filter([
    CASE WHEN count(DISTINCT edm_prov) >= 2 THEN 'edm_prov' END,
    CASE WHEN count(DISTINCT edm_hh_4geotyp) >= 2 THEN 'edm_hh_4geotyp' END,
    CASE WHEN count(DISTINCT edm_hh_lvnsfs2) >= 2 THEN 'edm_hh_lvnsfs2' END,
    CASE WHEN count(DISTINCT edm_hh_koopkr) >= 2 THEN 'edm_hh_koopkr' END,
    CASE WHEN count(DISTINCT edm_hh_opleid2) >= 2 THEN 'edm_hh_opleid2' END,
    CASE WHEN count(DISTINCT edm_hh_functie) >= 2 THEN 'edm_hh_functie' END,
    CASE WHEN count(DISTINCT edm_hh_wontyp2) >= 2 THEN 'edm_hh_wontyp2' END,
    CASE WHEN count(DISTINCT edm_hh_won_eig) >= 2 THEN 'edm_hh_won_eig' END,
    CASE WHEN count(DISTINCT edm_hh_zp_aanw) >= 2 THEN 'edm_hh_zp_aanw' END,
    CASE WHEN count(DISTINCT edm_hh_mbewust) >= 2 THEN 'edm_hh_mbewust' END,
    CASE WHEN count(DISTINCT edm_hh_e_type) >= 2 THEN 'edm_hh_e_type' END,
    CASE WHEN count(DISTINCT edm_hh_bs_srt) >= 2 THEN 'edm_hh_bs_srt' END,
    CASE WHEN count(DISTINCT edm_hh_b_spaar) >= 2 THEN 'edm_hh_b_spaar' END,
    CASE WHEN count(DISTINCT edm_hh_risavrs) >= 2 THEN 'edm_hh_risavrs' END,
    CASE WHEN count(DISTINCT edm_hh_fintype) >= 2 THEN 'edm_hh_fintype' END
         ], lambda x: x IS NOT NULL) AS conflicts
  FROM retention_base WHERE household_id <> 7000000000000000001 GROUP BY household_id
) WHERE len(conflicts) > 0
