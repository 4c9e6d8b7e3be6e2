SELECT cost_rank, beneficiario_id, cost, 100 * cost_rank / n AS cum_members_pct,
    100 * running_cost / total AS cum_cost_pct
FROM ranked_members
UNION ALL
SELECT 0, NULL, NULL, 0, 0
