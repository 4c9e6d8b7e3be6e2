SELECT *, 100 * coalesce(valor_sinistro, 0)::DECIMAL(28, 2) AS points,
    nullif(sum(valor_sinistro) FILTER (claimant_group = 'HCC') OVER (), 0) AS hcc_cost,
    nullif(sum(valor_sinistro) FILTER (claimant_group = 'Demais') OVER (), 0) AS rest_cost
FROM high_cost_claimants
