SELECT if(grouping(porte) = 0, 'porte', 'setor') AS dimension, coalesce(porte, setor) AS label,
    count(*) AS companies, sum(monthly_premium)::DECIMAL(28, 2) AS premium,
    100 * premium / (SELECT nullif(total_premium, 0) FROM revenue_concentration) AS pct_premium,
    premium / companies AS mean_premium
FROM premium_by_company
WHERE monthly_premium IS NOT NULL
GROUP BY GROUPING SETS (porte, setor)
