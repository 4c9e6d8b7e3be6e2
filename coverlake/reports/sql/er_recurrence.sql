SELECT avoidable_er AS visits, count(*) AS members,
    sum(count(*)) OVER (ORDER BY avoidable_er DESC)::BIGINT AS members_at_least,
    100 * count(*) / sum(count(*)) OVER () AS pct_claimants,
    100 * sum(avoidable_er) / sum(sum(avoidable_er)) OVER () AS pct_visits,
    avoidable_er >= 3 AS recurrent
FROM member_features
GROUP BY avoidable_er
QUALIFY avoidable_er > 0
