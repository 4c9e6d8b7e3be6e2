WITH cells AS (
    -- The outer joins give an empty table one row of nulls, which keeps its columns in the result.
    SELECT 'raw_utilizacao' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_utilizacao t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_beneficiarios' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_beneficiarios t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_contratos' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_contratos t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_empresas' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_empresas t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_corretores' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_corretores t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_planos' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_planos t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_operadoras' AS table_name, *
    FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_operadoras t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) FILTER (trim(cell, ' ') <> '') AS filled_count,
    count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *'))
        AS integer_count,
    count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *')) AS number_count,
    CASE filled_count WHEN 0 THEN 'string' WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double' ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY table_name, column_name
