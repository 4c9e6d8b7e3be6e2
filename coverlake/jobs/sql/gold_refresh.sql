SELECT 'dim_data' AS table_name, count(*) AS row_count, 0::BIGINT AS unresolved_rows,
    NULL::DECIMAL(28, 2) AS total_amount
FROM dim_date
UNION ALL SELECT 'dim_empresa', count(*), 0, NULL FROM dim_company
UNION ALL SELECT 'dim_plano', count(*), 0, NULL FROM dim_plan
UNION ALL SELECT 'dim_corretor', count(*), 0, NULL FROM dim_broker
UNION ALL SELECT 'dim_beneficiario', count(*), 0, NULL FROM dim_member
UNION ALL SELECT 'dim_evento_saude', count(*), 0, NULL FROM dim_event_kind
UNION ALL
SELECT 'fct_contratos', count(*), count(*) FILTER (list_count([*COLUMNS('^sk_')]) < 6),
    coalesce(sum(valor_mensal), 0)::DECIMAL(28, 2)
FROM fact_contracts
UNION ALL
SELECT 'fct_utilizacao', count(*), count(*) FILTER (list_count([*COLUMNS('^sk_')]) < 5),
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2)
FROM fact_claims
UNION ALL
SELECT 'fct_mensal_contrato', count(*), count(*) FILTER (list_count([*COLUMNS('^sk_')]) < 4),
    coalesce(sum(premio_competencia), 0)::DECIMAL(28, 2)
FROM fact_contract_month
