SELECT *, row_number() OVER (ORDER BY loss_ratio DESC NULLS LAST, empresa_id) AS risk_rank
FROM (
    SELECT empresa_id, empresa_nome, sum(valor_sinistros_mes)::DECIMAL(28, 2) AS claim_cost,
        sum(premio_competencia)::DECIMAL(28, 2) AS earned_premium,
        (100 * claim_cost)::HUGEINT / nullif(100 * earned_premium, 0)::HUGEINT AS loss_ratio
    FROM recent_contract_months JOIN dim_company USING (sk_empresa)
    GROUP BY empresa_id, empresa_nome
)
