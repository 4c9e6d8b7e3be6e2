SELECT *, row_number() OVER (ORDER BY avoidable DESC, visits DESC, especialidade) AS display_rank
FROM (
    SELECT especialidade, count(*) FILTER (flag_ps_evitavel) AS avoidable,
        count(*) FILTER (NOT flag_ps_evitavel) AS not_avoidable, count(*) AS visits
    FROM classified_claims
    WHERE tipo_evento = 'PRONTO-SOCORRO' AND especialidade IS NOT NULL
    GROUP BY especialidade
)
