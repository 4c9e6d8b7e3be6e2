SELECT empresa_id, coalesce(l.earned_premium, 0)::DECIMAL(28, 2) AS earned_premium,
    claim_cost AS allocated_cost, coalesce(moved, 0)::DECIMAL(28, 2) AS reassigned_cost,
    loss_ratio AS booked_ratio,
    (100 * (claim_cost + reassigned_cost))::HUGEINT / nullif(100 * l.earned_premium, 0)::HUGEINT
        AS repaired_ratio,
    CASE WHEN repaired_ratio >= 1 THEN 'critical' WHEN repaired_ratio >= 0.7 THEN 'alert'
        WHEN repaired_ratio < 0.7 THEN 'acceptable'
    END AS repaired_band
FROM loss_ratio_by_company l
LEFT JOIN (
    SELECT empresa_id, sum(valor_sinistro) AS moved
    FROM reassign_post_term_claims JOIN contracts ON contrato_id = new_contrato_id
    GROUP BY empresa_id
) USING (empresa_id)
