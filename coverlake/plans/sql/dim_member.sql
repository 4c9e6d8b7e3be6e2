SELECT row_number() OVER (ORDER BY beneficiario_id) AS sk_beneficiario, beneficiario_id, sexo,
    data_nascimento,
    (2025 - year(data_nascimento) - (month(data_nascimento) > 6)::INT)::INT AS idade,
    CASE WHEN idade <= 18 THEN '0-18' WHEN idade >= 59 THEN '59+'
        ELSE (idade - (idade + 1) % 5) || '-' || (idade - (idade + 1) % 5 + 4)
    END AS faixa_etaria,
    tipo_beneficiario, data_adesao, data_cancelamento,
    data_cancelamento IS NULL OR data_cancelamento > DATE '2025-06-30' AS flag_ativo
FROM members
