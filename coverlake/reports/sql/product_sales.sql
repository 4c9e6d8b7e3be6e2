SELECT plano_nome, operadora_nome, segmentacao, count(DISTINCT contrato_id) AS contracts,
    coalesce(sum(num_vidas), 0)::BIGINT AS lives
FROM fact_contracts JOIN dim_plan USING (sk_plano)
WHERE sk_data_venda BETWEEN 20240701 AND 20250630
GROUP BY ALL
