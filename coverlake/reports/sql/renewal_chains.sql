WITH RECURSIVE usable AS (
    SELECT * FROM contracts WHERE empresa_id IS NOT NULL AND vigencia_inicio <= vigencia_fim
), links AS (
    SELECT contrato_id, empresa_id,
        (SELECT first(n.contrato_id ORDER BY n.vigencia_inicio, n.contrato_id) FROM usable n
         WHERE c.status = 'RENOVADO' AND n.empresa_id = c.empresa_id
             AND n.vigencia_inicio >= c.vigencia_fim AND n.vigencia_inicio > c.vigencia_inicio
        ) AS successor_id
    FROM usable c
), chains AS (
    SELECT *, contrato_id AS final_id, 0::BIGINT AS renewals FROM links WHERE successor_id IS NULL
    UNION ALL
    SELECT links.*, final_id, renewals + 1
    FROM links JOIN chains ON links.successor_id = chains.contrato_id
)
SELECT * FROM chains
