SELECT claimant_group, age_from::INT AS age_from,
    count(*) FILTER (if(idade = 70, 69, idade) BETWEEN age_from AND age_from + 4) AS claims,
    claims / nullif(5 * count(*) FILTER (idade BETWEEN 5 AND 70), 0) AS density,
    median(idade) AS median_age
FROM (
    SELECT claimant_group, idade, unnest(range(5, 70, 5)) AS age_from
    FROM high_cost_claimants JOIN dim_member USING (beneficiario_id)
    WHERE idade IS NOT NULL
)
GROUP BY claimant_group, age_from
