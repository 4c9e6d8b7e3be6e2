SELECT contrato_id, corretor_id, corretor_nome, senioridade, data_admissao, meses_de_casa,
    vigencia_inicio, vigencia_fim, f.valor_mensal, f.num_vidas, ticket_por_vida, f.status,
    (3 * f.valor_mensal::DECIMAL(28, 2))::DECIMAL(28, 2) AS valor_trimestral
FROM contracts
JOIN fact_contracts f USING (contrato_id)
JOIN dim_broker USING (corretor_id)
WHERE year(vigencia_inicio) BETWEEN 2021 AND 2027 AND year(vigencia_fim) BETWEEN 2021 AND 2027
