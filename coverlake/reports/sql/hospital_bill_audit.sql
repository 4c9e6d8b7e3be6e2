SELECT evento_id, beneficiario_id, data_evento, tipo_evento, especialidade, valor_sinistro,
    operadora_nome, peers, cents[2] / 100 AS peer_median,
    valor_sinistro::DECIMAL(28, 2) * 100 > cents[3] + 3 * (cents[3] - cents[1]) AS outlier,
    same_day_bills
FROM (
    SELECT *, count(*) OVER peer_group AS peers,
        quantile_cont((valor_sinistro::DECIMAL(28, 2) * 100)::BIGINT, [0.25, 0.5, 0.75])
            OVER peer_group AS cents,
        if(beneficiario_id IS NULL OR data_evento IS NULL, 1, count(*) OVER same_care)
            AS same_day_bills
    FROM silver_claims
    LEFT JOIN members USING (beneficiario_id)
    LEFT JOIN fact_contracts USING (contrato_id)
    LEFT JOIN dim_plan USING (sk_plano)
    WHERE tipo_evento IN ('INTERNACAO', 'CIRURGIA') AND valor_sinistro > 0
    WINDOW peer_group AS (PARTITION BY tipo_evento, especialidade, operadora_nome),
        same_care AS (PARTITION BY beneficiario_id, data_evento, tipo_evento, especialidade)
)
WHERE outlier OR same_day_bills > 1
