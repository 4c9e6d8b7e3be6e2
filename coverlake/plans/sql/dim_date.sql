SELECT strftime(d, '%Y%m%d')::INT AS sk_data, d::DATE AS data, year(d)::INT AS ano,
    month(d)::INT AS mes, quarter(d)::INT AS trimestre, strftime(d, '%Y-%m') AS ano_mes
FROM generate_series(DATE '2021-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(d)
