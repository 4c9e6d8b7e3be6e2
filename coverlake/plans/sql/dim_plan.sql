SELECT row_number() OVER (ORDER BY plano_id) AS sk_plano, plano_id, plano_nome, operadora_id,
    operadora_nome, segmentacao, acomodacao,
    coalesce(coparticipacao = 'SIM', false) AS flag_coparticipacao, preco_vida_mes
FROM (SELECT DISTINCT ON (plano_id) * FROM silver_plans ORDER BY ALL NULLS LAST)
LEFT JOIN (SELECT DISTINCT ON (operadora_id) * FROM silver_insurers ORDER BY ALL NULLS LAST)
    USING (operadora_id)
WHERE plano_id IS NOT NULL
