SELECT DISTINCT ON (beneficiario_id) * FROM silver_members
WHERE beneficiario_id IS NOT NULL ORDER BY ALL NULLS LAST
