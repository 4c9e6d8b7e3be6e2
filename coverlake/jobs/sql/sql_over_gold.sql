SELECT ano, trimestre, operadora_nome, count(sold) AS contracts_sold,
    coalesce(sum(premio_competencia), 0)::DECIMAL(28, 2) AS earned_premium,
    count(sk_evento_saude) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS claim_cost
FROM (
    SELECT sk_plano, sk_data_venda AS sk_data, true AS sold FROM fact_contracts
    UNION ALL BY NAME
    SELECT sk_plano, sk_mes_competencia AS sk_data, premio_competencia FROM fact_contract_month
    UNION ALL BY NAME
    SELECT sk_plano, sk_data_evento AS sk_data, sk_evento_saude, valor_sinistro FROM fact_claims
)
JOIN dim_plan USING (sk_plano)
JOIN dim_date USING (sk_data)
GROUP BY ALL
