WITH delivered AS (
    SELECT 'raw_utilizacao' AS table_name, count(*) AS raw_rows FROM raw_utilizacao
    UNION ALL
    SELECT 'raw_beneficiarios' AS table_name, count(*) AS raw_rows FROM raw_beneficiarios
    UNION ALL
    SELECT 'raw_contratos' AS table_name, count(*) AS raw_rows FROM raw_contratos
    UNION ALL
    SELECT 'raw_empresas' AS table_name, count(*) AS raw_rows FROM raw_empresas
    UNION ALL
    SELECT 'raw_corretores' AS table_name, count(*) AS raw_rows FROM raw_corretores
    UNION ALL
    SELECT 'raw_planos' AS table_name, count(*) AS raw_rows FROM raw_planos
    UNION ALL
    SELECT 'raw_operadoras' AS table_name, count(*) AS raw_rows FROM raw_operadoras
), cleaned AS (
    SELECT 'raw_utilizacao' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_claims
    UNION ALL
    SELECT 'raw_beneficiarios' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_members
    UNION ALL
    SELECT 'raw_contratos' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_contracts
    UNION ALL
    SELECT 'raw_empresas' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_companies
    UNION ALL
    SELECT 'raw_corretores' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_brokers
    UNION ALL
    SELECT 'raw_planos' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_plans
    UNION ALL
    SELECT 'raw_operadoras' AS table_name, #1 AS id, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_insurers
), ids AS (
    SELECT table_name, id, count(*) AS kept, count(DISTINCT cells) AS versions
    FROM cleaned GROUP BY ALL
)
SELECT table_name, raw_rows,
    (raw_rows - coalesce(sum(kept), 0))::BIGINT AS exact_repeats,
    coalesce(sum(kept - versions), 0)::BIGINT AS spelling_repeats,
    coalesce(sum(kept) FILTER (id IS NULL), 0)::BIGINT AS rows_without_id,
    count(id) AS distinct_ids, count(id) FILTER (versions > 1) AS conflicting_ids
FROM delivered LEFT JOIN ids USING (table_name)
GROUP BY table_name, raw_rows
