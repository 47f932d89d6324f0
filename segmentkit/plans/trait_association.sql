WITH texts AS (
    SELECT row_number() OVER () AS id, channel, CAST(edm_prov AS VARCHAR) AS edm_prov, CAST(edm_hh_4geotyp AS VARCHAR) AS edm_hh_4geotyp, CAST(edm_hh_lvnsfs2 AS VARCHAR) AS edm_hh_lvnsfs2, CAST(edm_hh_koopkr AS VARCHAR) AS edm_hh_koopkr, CAST(edm_hh_opleid2 AS VARCHAR) AS edm_hh_opleid2, CAST(edm_hh_functie AS VARCHAR) AS edm_hh_functie, CAST(edm_hh_wontyp2 AS VARCHAR) AS edm_hh_wontyp2, CAST(edm_hh_won_eig AS VARCHAR) AS edm_hh_won_eig, CAST(edm_hh_zp_aanw AS VARCHAR) AS edm_hh_zp_aanw, CAST(edm_hh_mbewust AS VARCHAR) AS edm_hh_mbewust, CAST(edm_hh_e_type AS VARCHAR) AS edm_hh_e_type, CAST(edm_hh_bs_srt AS VARCHAR) AS edm_hh_bs_srt, CAST(edm_hh_b_spaar AS VARCHAR) AS edm_hh_b_spaar, CAST(edm_hh_risavrs AS VARCHAR) AS edm_hh_risavrs, CAST(edm_hh_fintype AS VARCHAR) AS edm_hh_fintype
    FROM retention_base
),
traits AS (SELECT generate_subscripts(t, 1) AS pos, unnest(t) AS trait FROM (SELECT ['channel', 'edm_prov', 'edm_hh_4geotyp', 'edm_hh_lvnsfs2', 'edm_hh_koopkr', 'edm_hh_opleid2', 'edm_hh_functie', 'edm_hh_wontyp2', 'edm_hh_won_eig', 'edm_hh_zp_aanw', 'edm_hh_mbewust', 'edm_hh_e_type', 'edm_hh_bs_srt', 'edm_hh_b_spaar', 'edm_hh_risavrs', 'edm_hh_fintype'] AS t)),
long AS (
    SELECT u.id, t.pos, t.trait, u.level
    FROM (UNPIVOT texts ON channel, edm_prov, edm_hh_4geotyp, edm_hh_lvnsfs2, edm_hh_koopkr, edm_hh_opleid2, edm_hh_functie, edm_hh_wontyp2, edm_hh_won_eig, edm_hh_zp_aanw, edm_hh_mbewust, edm_hh_e_type, edm_hh_bs_srt, edm_hh_b_spaar, edm_hh_risavrs, edm_hh_fintype INTO NAME trait VALUE level) u JOIN traits t ON t.trait = u.trait
),
cells AS (
    SELECT a.trait AS trait_a, b.trait AS trait_b, a.level AS la, b.level AS lb, count(*) AS o
    FROM long a JOIN long b ON a.id = b.id AND a.pos < b.pos
    GROUP BY ALL
),
left_levels AS (SELECT trait_a, trait_b, la, sum(o) AS n_a FROM cells GROUP BY ALL),
right_levels AS (SELECT trait_a, trait_b, lb, sum(o) AS n_b FROM cells GROUP BY ALL),
totals AS (
    SELECT trait_a, trait_b, sum(o) AS n, count(DISTINCT la) AS r, count(DISTINCT lb) AS c FROM cells GROUP BY ALL
),
grid AS (
    SELECT trait_a, trait_b, coalesce(o, 0) AS o, n_a * n_b / CAST(n AS DOUBLE) AS e
    FROM left_levels JOIN right_levels USING (trait_a, trait_b) JOIN totals USING (trait_a, trait_b)
    LEFT JOIN cells USING (trait_a, trait_b, la, lb)
),
chi AS (SELECT trait_a, trait_b, sum((o - e) * (o - e) / e) AS chi2 FROM grid GROUP BY ALL)
SELECT a.trait AS trait_a, b.trait AS trait_b, CAST(coalesce(n, 0) AS BIGINT) AS n, chi2,
       (r - 1) * (c - 1) AS dof,
       CASE WHEN least(r, c) > 1 THEN sqrt(chi2 / (n * (least(r, c) - 1))) END AS cramers_v
FROM traits a JOIN traits b ON a.pos < b.pos
LEFT JOIN totals t ON t.trait_a = a.trait AND t.trait_b = b.trait
LEFT JOIN chi ON chi.trait_a = a.trait AND chi.trait_b = b.trait
