SELECT grupo_evento, count(valor_sinistro) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost, avg(valor_sinistro) AS ticket,
    100 * claims / (SELECT all_rows FROM claim_totals) AS pct_volume,
    100 * cost / (SELECT all_cost FROM claim_totals) AS pct_cost,
    (cost * 0.1)::DECIMAL(28, 2) AS saving
FROM classified_claims
GROUP BY grupo_evento
