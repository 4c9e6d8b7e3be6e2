SELECT evento_id, beneficiario_id, data_evento, valor_sinistro, contrato_id AS old_contrato_id,
    (SELECT first(c.contrato_id ORDER BY c.vigencia_inicio DESC, c.contrato_id) FROM contracts c
     WHERE c.empresa_id = p.empresa_id AND data_evento BETWEEN c.vigencia_inicio AND c.vigencia_fim
    ) AS new_contrato_id
FROM placed_claims p
WHERE component = 'after_term'
