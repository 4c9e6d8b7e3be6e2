WITH visits AS (
    SELECT valor_sinistro,
        unnest(['er', if(flag_ps_evitavel, 'avoidable', 'not_avoidable')]) AS scope
    FROM classified_claims WHERE tipo_evento = 'PRONTO-SOCORRO'
)
SELECT scope, count(v.scope) AS visits, coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    avg(valor_sinistro) AS ticket,
    100 * count(v.scope) / (SELECT all_rows FROM claim_totals) AS pct_claims,
    100 * cost / (SELECT all_cost FROM claim_totals) AS pct_cost,
    100 * count(v.scope) / (SELECT nullif(count(*), 0) FROM visits WHERE scope = 'er') AS pct_er
FROM unnest(['er', 'avoidable', 'not_avoidable']) AS scopes(scope)
LEFT JOIN visits v USING (scope)
GROUP BY scope
