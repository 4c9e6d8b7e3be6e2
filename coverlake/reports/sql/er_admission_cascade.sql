SELECT flag_ps_evitavel, count(*) AS visits, count(days) AS followed,
    100 * followed / visits AS pct_followed,
    count(DISTINCT beneficiario_id) FILTER (days IS NOT NULL) AS members_followed,
    avg(days) AS mean_days
FROM (
    SELECT *, (
        SELECT min(a.data_evento - v.data_evento) FROM silver_claims a
        WHERE a.tipo_evento = 'INTERNACAO' AND a.beneficiario_id = v.beneficiario_id
            AND a.data_evento - v.data_evento BETWEEN 1 AND 30
    ) AS days
    FROM classified_claims v SEMI JOIN members USING (beneficiario_id)
    WHERE tipo_evento = 'PRONTO-SOCORRO' AND data_evento IS NOT NULL
)
GROUP BY flag_ps_evitavel
