SELECT empresa_id, claim_cost, earned_premium, loss_ratio, risk_band
FROM loss_ratio_by_company JOIN company_risk_bands USING (empresa_id)
WHERE risk_band IN ('alert', 'critical')
