SELECT plano_id, plano_nome, operadora_nome, preco_vida_mes,
    count(DISTINCT contrato_id) AS contracts,
    sum(valor_sinistros_mes)::DECIMAL(28, 2) AS claim_cost,
    coalesce(sum(premio_competencia), 0)::DECIMAL(28, 2) AS earned_premium,
    claim_cost / nullif(earned_premium, 0) AS loss_ratio
FROM recent_contract_months JOIN dim_plan USING (sk_plano)
GROUP BY plano_id, plano_nome, operadora_nome, preco_vida_mes
