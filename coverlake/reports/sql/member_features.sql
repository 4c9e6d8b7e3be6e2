SELECT beneficiario_id, coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    count(valor_sinistro) AS claims, avg(valor_sinistro) AS ticket,
    count(*) FILTER (flag_ps_evitavel) AS avoidable_er,
    m.idade, m.faixa_etaria, m.sexo, m.tipo_beneficiario, setor, porte, uf,
    operadora_nome, segmentacao, acomodacao, flag_coparticipacao
FROM claims_wide JOIN dim_member m USING (sk_beneficiario)
GROUP BY ALL
