SELECT contrato_id, ano_mes, day(last_day(first_day))::INT AS days_in_month,
    greatest(
        least(vigencia_fim, last_day(first_day)) - greatest(vigencia_inicio, first_day) + 1, 0
    )::INT AS days_in_force,
    valor_mensal AS full_premium,
    -- Whole cents keep the division exact.
    (0.01 * sign(valor_mensal) * ((
        (200 * abs(valor_mensal)::DECIMAL(28, 2))::HUGEINT * days_in_force // days_in_month + 1
    ) // 2))::DECIMAL(18, 2) AS prorated_premium
FROM term_months
WHERE ano_mes BETWEEN '2024-07' AND '2025-06'
