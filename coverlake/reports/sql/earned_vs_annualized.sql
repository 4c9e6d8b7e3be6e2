SELECT count(*) AS contracts, avg(months) AS mean_months, median(months) AS median_months,
    coalesce(sum(earned), 0)::DECIMAL(28, 2) AS earned_premium,
    coalesce(12 * sum(monthly), 0)::DECIMAL(28, 2) AS annualized_premium,
    coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost,
    annualized_premium / nullif(earned_premium, 0) AS inflation_factor,
    claim_cost / nullif(earned_premium, 0) AS earned_ratio,
    claim_cost / nullif(annualized_premium, 0) AS annualized_ratio
FROM (
    SELECT count(*) AS months, sum(premio_competencia) AS earned,
        max(premio_competencia) AS monthly, sum(valor_sinistros_mes) AS cost
    FROM recent_contract_months GROUP BY contrato_id
)
