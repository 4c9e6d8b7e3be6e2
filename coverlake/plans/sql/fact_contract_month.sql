SELECT (replace(ano_mes, '-', '') || '01')::INT AS sk_mes_competencia,
    sk_empresa, sk_plano, sk_corretor, contrato_id, ano_mes,
    valor_mensal AS premio_competencia, vidas_ativas,
    if(c.contrato_id IS NULL, 0, valor_sinistros_mes)::DECIMAL(18, 2) AS valor_sinistros_mes,
    coalesce(qtd_eventos_mes, 0) AS qtd_eventos_mes
FROM fact_contracts
JOIN active_lives_monthly USING (contrato_id)
LEFT JOIN claims_monthly c USING (contrato_id, ano_mes)
