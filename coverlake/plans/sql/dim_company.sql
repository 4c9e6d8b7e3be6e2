SELECT row_number() OVER (ORDER BY empresa_id) AS sk_empresa, *
FROM (SELECT DISTINCT ON (empresa_id) * FROM silver_companies ORDER BY ALL NULLS LAST)
WHERE empresa_id IS NOT NULL
