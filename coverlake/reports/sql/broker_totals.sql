SELECT corretor_id, corretor_nome, senioridade, meses_de_casa,
    coalesce(sum(valor_mensal), 0)::DECIMAL(28, 2) AS premium, count(*) AS contracts,
    coalesce(sum(num_vidas), 0)::BIGINT AS lives,
    count(*) FILTER (status = 'CANCELADO') AS cancelled
FROM contracts_in_force
WHERE corretor_nome IS NOT NULL AND senioridade IS NOT NULL AND meses_de_casa IS NOT NULL
GROUP BY ALL
