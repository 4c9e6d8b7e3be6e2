SELECT senioridade, count(*) AS brokers, avg(performance_index) AS mean_index,
    100 * sum(cancelled) / sum(contracts) AS cancel_pct,
    nullif(corr(meses_de_casa, premium), 'NaN') AS corr_tenure_premium,
    nullif(corr(meses_de_casa, premium_rate), 'NaN') AS corr_tenure_rate
FROM broker_performance_index
WHERE performance_index IS NOT NULL
GROUP BY ROLLUP (senioridade)
HAVING count(*) > 0
