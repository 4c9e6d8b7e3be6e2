SELECT *, row_number() OVER costliest AS cost_rank, sum(cost) OVER costliest AS running_cost,
    count(*) OVER () AS n, nullif(sum(cost) OVER (), 0) AS total,
    if(cost_rank <= (n * 5 + 99) // 100, 'HCC', 'Demais') AS claimant_group
FROM member_features
WINDOW costliest AS (ORDER BY cost DESC, beneficiario_id)
