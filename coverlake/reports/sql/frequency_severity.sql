WITH sides AS (
    SELECT claimant_group, count(DISTINCT beneficiario_id) AS members,
        count(valor_sinistro) AS claims, coalesce(sum(valor_sinistro), 0)::DECIMAL(28, 2) AS cost,
        claims / members AS frequency, cost / nullif(claims, 0) AS severity,
        cost / members AS cost_per_member
    FROM high_cost_claimants GROUP BY claimant_group
)
SELECT own.*, own.frequency / nullif(rest.frequency, 0) AS frequency_ratio,
    own.severity / nullif(rest.severity, 0) AS severity_ratio,
    own.cost_per_member / nullif(rest.cost_per_member, 0) AS cost_ratio
FROM sides own LEFT JOIN sides rest ON rest.claimant_group = 'Demais'
