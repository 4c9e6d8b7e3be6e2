SELECT empresa_id, c.empresa_nome, c.setor, c.porte, claim_cost, earned_premium, loss_ratio,
    CASE WHEN loss_ratio >= 1 THEN 'critical' WHEN loss_ratio >= 0.7 THEN 'alert'
        WHEN loss_ratio < 0.7 THEN 'acceptable'
    END AS risk_band,
    row_number() OVER (ORDER BY loss_ratio DESC NULLS LAST, empresa_id) AS risk_rank,
    (claim_cost - earned_premium)::DECIMAL(28, 2) AS technical_loss,
    row_number() OVER (ORDER BY claim_cost - earned_premium DESC, empresa_id) AS priority,
    booked.risk_band AS booked_band
FROM (
    SELECT empresa_id, sum(claim_cost)::DECIMAL(28, 2) AS claim_cost,
        sum(earned_premium)::DECIMAL(28, 2) AS earned_premium,
        sum((100 * claim_cost)::HUGEINT) / nullif(sum((100 * earned_premium)::HUGEINT), 0)
            AS loss_ratio
    FROM loss_ratio_company_month GROUP BY empresa_id
)
JOIN dim_company c USING (empresa_id)
LEFT JOIN company_risk_bands booked USING (empresa_id)
