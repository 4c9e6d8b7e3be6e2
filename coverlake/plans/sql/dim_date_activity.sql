SELECT *,
    (SELECT count(*) FROM contracts WHERE data_venda = data) AS contracts_sold,
    (SELECT count(*) FROM contracts WHERE vigencia_inicio = data) AS terms_started,
    (SELECT count(*) FROM contracts WHERE vigencia_fim = data) AS terms_ended,
    (SELECT count(*) FROM silver_claims WHERE data_evento = data) AS claims
FROM dim_date
