SELECT
    CASE WHEN grouping(setor) = 0 THEN 'setor' WHEN grouping(porte) = 0 THEN 'porte' ELSE 'all' END
        AS dimension,
    coalesce(setor, porte) AS label, count(*) AS companies,
    count(*) FILTER (risk_band = 'acceptable') AS acceptable,
    count(*) FILTER (risk_band = 'alert') AS alert,
    count(*) FILTER (risk_band = 'critical') AS critical, alert + critical AS flagged,
    100 * sum(claim_cost) / nullif(sum(earned_premium), 0) AS portfolio_pct,
    avg(loss_pct) AS mean_pct, median(loss_pct) AS median_pct
FROM company_risk_bands JOIN loss_ratio_by_company USING (empresa_id)
GROUP BY GROUPING SETS (setor, porte, ())
HAVING count(*) > 0
