SELECT strftime(data_venda, '%Y%m%d')::INT AS sk_data_venda,
    strftime(vigencia_inicio, '%Y%m%d')::INT AS sk_vigencia_inicio,
    strftime(vigencia_fim, '%Y%m%d')::INT AS sk_vigencia_fim,
    sk_empresa, sk_plano, sk_corretor, contrato_id, status, num_vidas, valor_mensal,
    try_cast(12 * valor_mensal::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS valor_anualizado,
    -- Whole cents keep the division exact.
    CASE WHEN num_vidas > 0 THEN 0.01 * sign(valor_mensal)
        * (((200 * abs(valor_mensal)::DECIMAL(28, 2))::HUGEINT // num_vidas + 1) // 2)
    END::DECIMAL(18, 2) AS ticket_por_vida
FROM contracts
LEFT JOIN dim_company USING (empresa_id)
LEFT JOIN dim_plan USING (plano_id)
LEFT JOIN dim_broker USING (corretor_id)
