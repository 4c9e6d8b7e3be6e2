SELECT if(grouping(status) = 0, 'status', 'all') AS scope, status, count(*) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    median(data_evento - vigencia_fim) AS median_days_late,
    count(new_contrato_id) AS covered_claims,
    coalesce(sum(valor_sinistro) FILTER (new_contrato_id IS NOT NULL), 0)::DECIMAL(28, 2)
        AS covered_cost,
    100 * covered_cost / nullif(cost, 0) AS pct_covered
FROM reassign_post_term_claims JOIN contracts ON contrato_id = old_contrato_id
GROUP BY ROLLUP (status)
HAVING count(*) > 0
