SELECT empresa_id, empresa_nome, claim_cost, earned_premium, 100 * loss_ratio AS loss_pct,
    CASE WHEN loss_ratio >= 1 THEN 'critical' WHEN loss_ratio >= 0.7 THEN 'alert' ELSE 'watch' END
        AS tier,
    (claim_cost - earned_premium)::DECIMAL(28, 2) AS technical_loss,
    row_number() OVER (ORDER BY claim_cost - earned_premium DESC, empresa_id) AS priority
FROM loss_ratio_by_company
WHERE loss_ratio >= 0.65
