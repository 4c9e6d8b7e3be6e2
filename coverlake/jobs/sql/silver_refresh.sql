WITH raw AS (
    SELECT 'silver_utilizacao' AS table_name, [*COLUMNS(*)] AS cells FROM raw_utilizacao
    UNION ALL
    SELECT 'silver_beneficiarios' AS table_name, [*COLUMNS(*)] AS cells FROM raw_beneficiarios
    UNION ALL
    SELECT 'silver_contratos' AS table_name, [*COLUMNS(*)] AS cells FROM raw_contratos
    UNION ALL
    SELECT 'silver_empresas' AS table_name, [*COLUMNS(*)] AS cells FROM raw_empresas
    UNION ALL
    SELECT 'silver_corretores' AS table_name, [*COLUMNS(*)] AS cells FROM raw_corretores
    UNION ALL
    SELECT 'silver_planos' AS table_name, [*COLUMNS(*)] AS cells FROM raw_planos
    UNION ALL
    SELECT 'silver_operadoras' AS table_name, [*COLUMNS(*)] AS cells FROM raw_operadoras
), written AS (
    SELECT 'silver_utilizacao' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_claims
    UNION ALL
    SELECT 'silver_beneficiarios' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_members
    UNION ALL
    SELECT 'silver_contratos' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_contracts
    UNION ALL
    SELECT 'silver_empresas' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_companies
    UNION ALL
    SELECT 'silver_corretores' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_brokers
    UNION ALL
    SELECT 'silver_planos' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_plans
    UNION ALL
    SELECT 'silver_operadoras' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM silver_insurers
)
SELECT table_name,
    (SELECT count(*) FROM raw WHERE table_name = t.table_name) AS rows_in,
    (SELECT count(*) FROM written WHERE table_name = t.table_name) AS rows_out,
    (SELECT coalesce(sum(len(cells) - list_count(cells)), 0) FROM written
     WHERE table_name = t.table_name)::BIGINT AS null_values,
    ((SELECT coalesce(sum(list_count(cells)), 0) FROM (SELECT DISTINCT * FROM raw)
      WHERE table_name = t.table_name)
     - (SELECT coalesce(sum(list_count(cells)), 0) FROM written WHERE table_name = t.table_name)
    )::BIGINT AS unreadable_values
FROM unnest([
    'silver_utilizacao', 'silver_beneficiarios', 'silver_contratos', 'silver_empresas',
    'silver_corretores', 'silver_planos', 'silver_operadoras'
]) AS t(table_name)
