SELECT top_pct, count(cost_rank) AS members, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost,
    100 * sum(cost) / max(total) AS pct_cost
FROM unnest([1, 2, 5, 10, 20, 50]) AS tops(top_pct)
LEFT JOIN ranked_members ON cost_rank <= (n * top_pct + 99) // 100
GROUP BY top_pct
