WITH indexes AS (
    -- Rates are compared by cross-multiplying. Winning counts 1, and a tie counts a half.
    SELECT a.corretor_id, 100 * (sum(
        sign(a.premium * b.meses_de_casa - b.premium * a.meses_de_casa)
        + sign(a.contracts * b.meses_de_casa - b.contracts * a.meses_de_casa)
        + sign(a.lives * b.meses_de_casa - b.lives * a.meses_de_casa)
    ) / 3 + count(*) + 1) / 2 / count(*) AS performance_index
    FROM broker_totals a JOIN broker_totals b ON a.meses_de_casa > 0 AND b.meses_de_casa > 0
    GROUP BY a.corretor_id
)
SELECT t.*,
    if(meses_de_casa > 0, premium * 12 / meses_de_casa, NULL) AS premium_rate,
    if(meses_de_casa > 0, contracts * 12 / meses_de_casa, NULL) AS contract_rate,
    if(meses_de_casa > 0, lives * 12 / meses_de_casa, NULL) AS lives_rate,
    performance_index
FROM broker_totals t LEFT JOIN indexes USING (corretor_id)
