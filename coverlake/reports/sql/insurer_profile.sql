SELECT f.operadora_nome, count(*) AS members, avg(cost) AS mean_cost,
    median(cost::DOUBLE) AS median_cost, avg(claims) AS claims_per_member,
    avg(preco_vida_mes) AS mean_price
FROM member_features f
JOIN members USING (beneficiario_id)
JOIN contracts USING (contrato_id)
JOIN dim_plan USING (plano_id)
WHERE f.operadora_nome IS NOT NULL
GROUP BY f.operadora_nome
