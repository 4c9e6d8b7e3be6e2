SELECT dimension, label, claimant_group, count(*) AS members, sum(cost)::DECIMAL(28, 2) AS cost,
    100 * count(*) / sum(count(*)) OVER whole AS pct_members,
    100 * sum(cost) / nullif(sum(sum(cost)) OVER whole, 0) AS pct_cost
FROM (
    SELECT r.*, if(data_cancelamento IS NULL, 'no', 'yes') AS cancelled
    FROM ranked_members r JOIN dim_member USING (beneficiario_id)
) UNPIVOT INCLUDE NULLS (label FOR dimension IN (faixa_etaria, sexo, tipo_beneficiario, cancelled))
GROUP BY dimension, label, claimant_group
WINDOW whole AS (PARTITION BY dimension, claimant_group)
