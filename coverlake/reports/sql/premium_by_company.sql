SELECT row_number() OVER (ORDER BY sum(valor_mensal) DESC NULLS LAST, empresa_nome, setor, porte)
        AS premium_rank,
    empresa_nome, setor, porte, sum(valor_mensal)::DECIMAL(28, 2) AS monthly_premium
FROM fact_contracts JOIN dim_company USING (sk_empresa)
WHERE sk_data_venda BETWEEN 20240701 AND 20250630
GROUP BY empresa_nome, setor, porte
