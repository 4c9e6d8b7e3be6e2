SELECT f.*, tipo_evento, especialidade, grupo_evento, flag_ps_evitavel,
    sexo, data_nascimento, idade, faixa_etaria, tipo_beneficiario, data_adesao, data_cancelamento,
    flag_ativo, empresa_nome, setor, porte, uf,
    plano_nome, operadora_nome, segmentacao, acomodacao, flag_coparticipacao, preco_vida_mes
FROM fact_claims f
LEFT JOIN dim_event_kind USING (sk_evento_saude)
LEFT JOIN dim_member USING (sk_beneficiario)
LEFT JOIN dim_company USING (sk_empresa)
LEFT JOIN dim_plan USING (sk_plano)
