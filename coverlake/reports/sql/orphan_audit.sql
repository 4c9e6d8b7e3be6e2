SELECT 'silver_utilizacao' AS child_table, 'beneficiario_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    coalesce(sum(valor_sinistro) FILTER (id IS NOT NULL AND parent IS NULL), 0)
        ::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, beneficiario_id AS id FROM silver_claims)
LEFT JOIN (SELECT DISTINCT beneficiario_id AS parent FROM silver_members) ON id = parent
UNION ALL
SELECT 'silver_beneficiarios' AS child_table, 'contrato_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    NULL::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, contrato_id AS id FROM silver_members)
LEFT JOIN (SELECT DISTINCT contrato_id AS parent FROM silver_contracts) ON id = parent
UNION ALL
SELECT 'silver_beneficiarios' AS child_table, 'empresa_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    NULL::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, empresa_id AS id FROM silver_members)
LEFT JOIN (SELECT DISTINCT empresa_id AS parent FROM silver_companies) ON id = parent
UNION ALL
SELECT 'silver_contratos' AS child_table, 'empresa_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    coalesce(sum(valor_mensal) FILTER (id IS NOT NULL AND parent IS NULL), 0)
        ::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, empresa_id AS id FROM silver_contracts)
LEFT JOIN (SELECT DISTINCT empresa_id AS parent FROM silver_companies) ON id = parent
UNION ALL
SELECT 'silver_contratos' AS child_table, 'plano_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    coalesce(sum(valor_mensal) FILTER (id IS NOT NULL AND parent IS NULL), 0)
        ::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, plano_id AS id FROM silver_contracts)
LEFT JOIN (SELECT DISTINCT plano_id AS parent FROM silver_plans) ON id = parent
UNION ALL
SELECT 'silver_contratos' AS child_table, 'corretor_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    coalesce(sum(valor_mensal) FILTER (id IS NOT NULL AND parent IS NULL), 0)
        ::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, corretor_id AS id FROM silver_contracts)
LEFT JOIN (SELECT DISTINCT corretor_id AS parent FROM silver_brokers) ON id = parent
UNION ALL
SELECT 'silver_planos' AS child_table, 'operadora_id' AS key_column,
    count(*) AS child_rows, count(*) - count(id) AS null_key_rows,
    count(id) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent IS NULL) AS orphan_keys,
    NULL::DECIMAL(28, 2) AS orphan_amount
FROM (SELECT *, operadora_id AS id FROM silver_plans)
LEFT JOIN (SELECT DISTINCT operadora_id AS parent FROM silver_insurers) ON id = parent
