SELECT strftime(data_evento, '%Y%m%d')::INT AS sk_data_evento, sk_beneficiario,
    dim_company.sk_empresa, sk_plano, sk_evento_saude, evento_id, contrato_id, valor_sinistro
FROM classified_claims
LEFT JOIN dim_member USING (beneficiario_id)
LEFT JOIN members USING (beneficiario_id)
LEFT JOIN dim_company USING (empresa_id)
LEFT JOIN fact_contracts USING (contrato_id)
