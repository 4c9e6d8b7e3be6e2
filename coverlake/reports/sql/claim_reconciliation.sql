SELECT component, count(data_evento) AS claims,
    coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
    100 * cost / (SELECT nullif(sum(valor_sinistro), 0) FROM placed_claims) AS pct_cost
FROM unnest(['window_edge', 'no_term', 'before_term', 'after_term', 'allocated']) AS t(component)
LEFT JOIN placed_claims USING (component)
GROUP BY component
