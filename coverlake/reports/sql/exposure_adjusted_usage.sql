SELECT faixa_etaria, count(DISTINCT m.beneficiario_id) AS members,
    count(DISTINCT (m.beneficiario_id, data)) AS member_months, count(data_evento) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    claims / member_months AS claims_per_member_month, cost / member_months AS cost_per_member_month
FROM dim_member m
JOIN dim_date ON data_adesao <= last_day(data) AND coalesce(data_cancelamento, data) >= data
LEFT JOIN silver_claims c
    ON c.beneficiario_id = m.beneficiario_id AND last_day(data_evento) = last_day(data)
WHERE day(data) = 1 AND ano_mes BETWEEN '2024-07' AND '2025-06'
GROUP BY faixa_etaria
