SELECT DISTINCT ON (contrato_id) * FROM silver_contracts
WHERE contrato_id IS NOT NULL ORDER BY ALL NULLS LAST
