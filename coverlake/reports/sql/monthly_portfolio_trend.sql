WITH monthly AS (
    SELECT ano_mes, count(*) AS contracts, sum(vidas_ativas)::BIGINT AS lives,
        coalesce(sum(premio_competencia), 0)::DECIMAL(28, 2) AS earned_premium,
        sum(valor_sinistros_mes)::DECIMAL(28, 2) AS claim_cost,
        sum(qtd_eventos_mes)::BIGINT AS claims
    FROM fact_contract_month WHERE ano_mes <= '2025-06' GROUP BY ano_mes
)
SELECT m.*, m.claim_cost / nullif(m.lives, 0) AS pmpm,
    m.claim_cost / nullif(m.earned_premium, 0) AS loss_ratio, m.lives - b.lives AS lives_change
FROM monthly m
LEFT JOIN monthly b ON (b.ano_mes || '-01')::DATE + INTERVAL 1 MONTH = (m.ano_mes || '-01')::DATE
