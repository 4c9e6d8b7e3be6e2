SELECT row_number() OVER (ORDER BY corretor_id) AS sk_corretor, *,
    date_diff('month', data_admissao, DATE '2025-06-30')::INT AS meses_de_casa
FROM (SELECT DISTINCT ON (corretor_id) * FROM silver_brokers ORDER BY ALL NULLS LAST)
WHERE corretor_id IS NOT NULL
