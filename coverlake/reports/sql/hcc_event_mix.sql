SELECT tipo_evento, sum(points) FILTER (claimant_group = 'HCC') / max(hcc_cost) AS hcc_pct,
    sum(points) FILTER (claimant_group = 'Demais') / max(rest_cost) AS rest_pct
FROM claim_cost_shares
WHERE tipo_evento IS NOT NULL
GROUP BY tipo_evento
HAVING hcc_pct > 1 OR rest_pct > 1
