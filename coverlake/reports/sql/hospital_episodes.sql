WITH gaps AS (
    SELECT *, data_evento - lag(data_evento) OVER (PARTITION BY beneficiario_id ORDER BY data_evento)
        AS gap
    FROM silver_claims SEMI JOIN members USING (beneficiario_id)
    WHERE tipo_evento IN ('INTERNACAO', 'CIRURGIA') AND data_evento IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
        OVER (PARTITION BY beneficiario_id ORDER BY data_evento) AS episode
    FROM gaps
)
SELECT beneficiario_id, episode, first_day, max(data_evento) AS last_day, count(*) AS claims,
    greatest(count(DISTINCT data_evento) FILTER (tipo_evento = 'INTERNACAO') - 1, 0) AS readmissions,
    greatest(count(DISTINCT data_evento) FILTER (tipo_evento = 'CIRURGIA') - 1, 0)
        AS repeat_surgeries,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    coalesce(sum(valor_sinistro) FILTER (data_evento > first_day), 0)::DECIMAL(28, 2) AS return_cost
FROM (
    SELECT *, min(data_evento) OVER (PARTITION BY beneficiario_id, episode) AS first_day
    FROM numbered
)
GROUP BY beneficiario_id, episode, first_day
