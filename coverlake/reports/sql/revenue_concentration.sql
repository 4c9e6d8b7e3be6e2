SELECT count(p) AS companies, coalesce(sum(p), 0)::DECIMAL(28, 2) AS total_premium,
    100 * sum(p) FILTER (premium_rank <= 5) / nullif(sum(p), 0) AS top5_pct,
    100 * sum(p) FILTER (premium_rank <= 10) / nullif(sum(p), 0) AS top10_pct,
    avg(p) AS mean_premium, median(p::DOUBLE) AS median_premium,
    max(p) / min(p) FILTER (p > 0) AS max_min_ratio
FROM (SELECT premium_rank, monthly_premium AS p FROM premium_by_company)
