SELECT empresa_id, loss_ratio, risk_band, beneficiario_id AS top_beneficiario_id, top_cost,
    (100 * (claim_cost - top_cost))::HUGEINT / (100 * earned_premium)::HUGEINT AS ratio_without_top,
    CASE WHEN ratio_without_top >= 1 THEN 'critical' WHEN ratio_without_top >= 0.7 THEN 'alert'
        ELSE 'acceptable'
    END AS band_without_top
FROM loss_ratio_alerts
JOIN (
    SELECT empresa_id, beneficiario_id, coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS top_cost
    FROM placed_claims WHERE component = 'allocated' GROUP BY ALL
) USING (empresa_id)
QUALIFY row_number() OVER (PARTITION BY empresa_id ORDER BY top_cost DESC, beneficiario_id) = 1
