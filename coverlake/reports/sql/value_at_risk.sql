SELECT direction, count(contrato_id) AS contracts, coalesce(sum(num_vidas), 0)::BIGINT AS lives,
    coalesce(sum(valor_mensal), 0)::DECIMAL(28, 2) AS premium_at_risk,
    coalesce(sum(valor_mensal) FILTER (status = 'CANCELADO'), 0)::DECIMAL(28, 2) AS premium_lost,
    coalesce(sum(valor_mensal) FILTER (status = 'RENOVADO'), 0)::DECIMAL(28, 2) AS premium_retained,
    100 * premium_lost / nullif(premium_at_risk, 0) AS pct_lost,
    (3 * premium_at_risk)::DECIMAL(28, 2) AS quarterly_at_risk
FROM unnest(['past', 'next']) AS directions(direction)
LEFT JOIN expiring_contracts USING (direction)
GROUP BY direction
