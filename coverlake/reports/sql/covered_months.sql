SELECT beneficiario_id, faixa_etaria, strftime(first_day, '%Y-%m') AS ano_mes
FROM dim_member
JOIN (SELECT data AS first_day FROM dim_date WHERE day(data) = 1)
    ON data_adesao <= last_day(first_day) AND coalesce(data_cancelamento, first_day) >= first_day
