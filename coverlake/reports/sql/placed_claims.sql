SELECT u.*, c.*,
    CASE WHEN data_evento = DATE '2024-06-30' THEN 'window_edge'
        WHEN NOT EXISTS (SELECT 1 FROM term_months t WHERE t.contrato_id = c.contrato_id)
            THEN 'no_term'
        WHEN last_day(data_evento) < last_day(vigencia_inicio) THEN 'before_term'
        WHEN last_day(data_evento) > last_day(vigencia_fim) THEN 'after_term'
        ELSE 'allocated'
    END AS component
FROM silver_claims u
LEFT JOIN members m USING (beneficiario_id)
LEFT JOIN contracts c ON c.contrato_id = m.contrato_id
WHERE data_evento BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'
