SELECT
    row_number() OVER (ORDER BY tipo_evento NULLS FIRST, especialidade NULLS FIRST)
        AS sk_evento_saude,
    tipo_evento, especialidade,
    CASE WHEN tipo_evento = 'PRONTO-SOCORRO' THEN 'URGENCIA'
        WHEN tipo_evento IN ('EXAME', 'EXAME DE IMAGEM') THEN 'DIAGNOSTICO'
        WHEN tipo_evento IN ('INTERNACAO', 'CIRURGIA') THEN 'HOSPITALAR'
        ELSE 'ELETIVO'
    END AS grupo_evento,
    coalesce(tipo_evento = 'PRONTO-SOCORRO' AND especialidade IN (
        'CLINICA GERAL', 'PEDIATRIA', 'DERMATOLOGIA', 'OFTALMOLOGIA', 'GINECOLOGIA',
        'OTORRINOLARINGOLOGIA', 'NUTRICAO', 'ENDOCRINOLOGIA', 'PSIQUIATRIA'
    ), false) AS flag_ps_evitavel
FROM (SELECT DISTINCT tipo_evento, especialidade FROM silver_claims)
