SELECT *, strftime(first_day, '%Y-%m') AS ano_mes
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('month', vigencia_inicio), date_trunc('month', vigencia_fim), INTERVAL 1 MONTH
    ))::DATE AS first_day
    FROM contracts
)
