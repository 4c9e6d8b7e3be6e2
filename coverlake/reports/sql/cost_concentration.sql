SELECT count(*) AS members, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_cost,
    2 * sum((n + 1 - cost_rank) * cost) / (max(n) * max(total)) - (max(n) + 1) / max(n) AS gini,
    100 * avg((running_cost / total <= 0.5)::INT) AS pct_members_50,
    100 * avg((running_cost / total <= 0.8)::INT) AS pct_members_80,
    avg(cost) AS mean_cost, median(cost::DOUBLE) AS median_cost,
    quantile_cont(cost::DOUBLE, 0.9) AS p90_cost, max(cost) AS max_cost
FROM ranked_members
