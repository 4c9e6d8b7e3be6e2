SELECT t.contrato_id, ano_mes, count(beneficiario_id) AS vidas_ativas
FROM term_months t
LEFT JOIN members m ON m.contrato_id = t.contrato_id AND data_adesao <= last_day(first_day)
    AND coalesce(data_cancelamento, DATE '9999-12-31') >= first_day
GROUP BY ALL
