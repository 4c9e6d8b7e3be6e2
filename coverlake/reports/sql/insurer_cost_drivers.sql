WITH exposure AS (
    SELECT beneficiario_id, ano_mes, faixa_etaria, operadora_nome
    FROM covered_months JOIN members USING (beneficiario_id)
    JOIN fact_contracts USING (contrato_id) JOIN dim_plan USING (sk_plano)
    WHERE ano_mes BETWEEN '2024-07' AND '2025-06' AND operadora_nome IS NOT NULL
), entries AS (
    SELECT operadora_nome, faixa_etaria, 1 AS months FROM exposure
    UNION ALL BY NAME
    SELECT operadora_nome, faixa_etaria, valor_sinistro,
        avg(valor_sinistro) OVER (PARTITION BY tipo_evento, especialidade) AS price
    FROM exposure JOIN silver_claims USING (beneficiario_id)
    WHERE strftime(data_evento, '%Y-%m') = ano_mes AND valor_sinistro IS NOT NULL
)
SELECT operadora_nome, count(months) AS member_months, count(price) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    coalesce(sum(price), 0) AS standard_cost, sum(months * band_rate) AS expected_cost,
    expected_cost / nullif(sum(months * pmpm), 0) AS age_index,
    standard_cost / nullif(expected_cost, 0) AS use_index,
    cost / nullif(standard_cost, 0) AS price_index
FROM (
    SELECT *, coalesce(sum(price) OVER band, 0) / sum(months) OVER band AS band_rate,
        sum(valor_sinistro) OVER () / sum(months) OVER () AS pmpm
    FROM entries WINDOW band AS (PARTITION BY faixa_etaria)
)
GROUP BY operadora_nome
