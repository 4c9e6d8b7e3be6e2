WITH dependents AS (
    SELECT 1 AS id, count(DISTINCT flag_ps_evitavel) AS n FROM claims_wide
    WHERE tipo_evento = 'PRONTO-SOCORRO' AND especialidade IS NOT NULL GROUP BY especialidade
    UNION ALL
    SELECT 2, count(DISTINCT flag_ps_evitavel) FROM claims_wide
    WHERE especialidade IS NOT NULL GROUP BY especialidade
    UNION ALL
    SELECT 3, count(DISTINCT sk_empresa) FROM claims_wide
    WHERE contrato_id IS NOT NULL GROUP BY contrato_id
    UNION ALL
    SELECT 4, count(DISTINCT porte) FROM claims_wide
    WHERE empresa_nome IS NOT NULL GROUP BY empresa_nome
)
SELECT scope, determinant, dependent, count(*) FILTER (n > 0) AS determinant_values,
    count(*) FILTER (n > 1) AS violating_values, violating_values = 0 AS holds
FROM (VALUES
    (1, 'er', 'especialidade', 'flag_ps_evitavel'), (2, 'all', 'especialidade', 'flag_ps_evitavel'),
    (3, 'all', 'contrato_id', 'sk_empresa'), (4, 'all', 'empresa_nome', 'porte')
) AS checks(id, scope, determinant, dependent)
LEFT JOIN dependents USING (id)
GROUP BY scope, determinant, dependent
