SELECT
    CASE WHEN grouping(operadora_nome) = 0 THEN 'operadora_nome'
        WHEN grouping(segmentacao) = 0 THEN 'segmentacao' ELSE 'all'
    END AS dimension,
    coalesce(operadora_nome, segmentacao) AS label, count(*) AS plans,
    sum(contracts)::BIGINT AS contracts,
    100 * sum(contracts) / (SELECT sum(contracts) FROM product_sales) AS pct_contracts,
    avg(contracts) AS mean_per_plan, median(contracts) AS median_per_plan,
    count(*) FILTER (contracts = 1) AS single_sale_plans
FROM product_sales
GROUP BY GROUPING SETS (operadora_nome, segmentacao, ())
HAVING count(*) > 0
