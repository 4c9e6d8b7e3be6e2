WITH flags AS (
    SELECT w.sk_beneficiario AS member, COLUMNS(w.*) IS NULL
    FROM (SELECT 1) LEFT JOIN claims_wide w ON w.sk_beneficiario IS NOT NULL
), per_member AS (
    SELECT column_name, count(member) AS n, count(member) FILTER (missing) AS gaps
    FROM flags UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE member)))
    GROUP BY column_name, member
)
SELECT column_name, sum(gaps)::BIGINT AS null_rows, 100 * sum(gaps) / nullif(sum(n), 0) AS pct_rows,
    count(*) FILTER (gaps > 0) AS members_affected,
    count(*) FILTER (gaps > 0 AND gaps = n) AS members_all_null,
    members_affected = members_all_null AS all_or_nothing
FROM per_member
GROUP BY column_name
