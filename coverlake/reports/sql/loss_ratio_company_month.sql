SELECT *, claim_cost / nullif(earned_premium, 0) AS loss_ratio,
    sum(claim_cost) OVER company / nullif(sum(earned_premium) OVER company, 0) AS window_loss_ratio
FROM (
    SELECT empresa_id, ano_mes,
        coalesce(sum(premio_competencia), 0)::DECIMAL(28, 2) AS earned_premium,
        coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS claim_cost
    FROM (
        SELECT sk_empresa, ano_mes, premio_competencia FROM fact_contract_month
        UNION ALL BY NAME
        SELECT sk_empresa, ano_mes, valor_sinistro
        FROM fact_claims JOIN dim_date ON sk_data = sk_data_evento
    ) JOIN dim_company USING (sk_empresa)
    WHERE ano_mes BETWEEN '2024-07' AND '2025-06'
    GROUP BY ALL
)
WINDOW company AS (PARTITION BY empresa_id)
