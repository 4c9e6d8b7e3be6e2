SELECT beneficiario_id, claims, ticket,
    coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0) AS z_claims,
    coalesce((t - avg(t) OVER ()) / nullif(stddev_pop(t) OVER (), 0), 0) AS z_ticket
FROM (
    SELECT *, ln(1 + claims) AS c, ln(1 + ticket) AS t
    FROM member_features WHERE claims >= 1 AND cost >= 0
)
