SELECT empresa_nome,
    nullif(first(setor ORDER BY sk_empresa), '') AS setor,
    nullif(first(porte ORDER BY sk_empresa), '') AS porte,
    count(*) AS claims, coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    count(*) FILTER (flag_ps_evitavel) AS avoidable_er, min(data_adesao) AS first_enrolment
FROM claims_wide
WHERE empresa_nome <> ''
GROUP BY empresa_nome
