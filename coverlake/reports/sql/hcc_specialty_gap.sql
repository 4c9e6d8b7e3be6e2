SELECT especialidade, sum(points) FILTER (claimant_group = 'HCC') / max(hcc_cost) AS hcc_pct,
    sum(points) FILTER (claimant_group = 'Demais') / max(rest_cost) AS rest_pct,
    hcc_pct - rest_pct AS gap_points
FROM claim_cost_shares
WHERE especialidade IS NOT NULL
GROUP BY especialidade
