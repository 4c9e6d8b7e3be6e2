SELECT *, avg(pct_cost) OVER () AS mean_pct_cost
FROM (
    SELECT especialidade, count(valor_sinistro) AS claims,
        coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost, avg(valor_sinistro) AS ticket,
        100 * cost / (SELECT all_cost FROM claim_totals) AS pct_cost
    FROM silver_claims
    WHERE especialidade IS NOT NULL
    GROUP BY especialidade
)
