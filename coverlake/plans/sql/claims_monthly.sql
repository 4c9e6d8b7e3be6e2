SELECT contrato_id, strftime(data_evento, '%Y-%m') AS ano_mes,
    try_cast(coalesce(sum(valor_sinistro), 0) AS DECIMAL(18, 2)) AS valor_sinistros_mes,
    count(evento_id) AS qtd_eventos_mes
FROM silver_claims JOIN members USING (beneficiario_id)
WHERE contrato_id IS NOT NULL AND data_evento IS NOT NULL
GROUP BY ALL
