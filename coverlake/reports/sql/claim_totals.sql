SELECT nullif(count(*), 0) AS all_rows, nullif(sum(valor_sinistro), 0) AS all_cost
FROM silver_claims
