SELECT empresa_id, empresa_nome, count(*) AS claims, count(DISTINCT sk_beneficiario) AS claimants,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost
FROM fact_claims
JOIN dim_company USING (sk_empresa)
ANTI JOIN recent_contract_months USING (sk_empresa)
WHERE sk_data_evento BETWEEN 20240701 AND 20250630
GROUP BY ALL
