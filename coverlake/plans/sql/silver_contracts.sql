SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    CASE WHEN regexp_full_match(COLUMNS('^data|^vig'), '\d{4}-\d\d-\d\d|\d\d(-\d\d-|/\d\d/)\d{4}')
        THEN try_strptime(COLUMNS('^data|^vig'), ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END,
    try_cast(regexp_replace(
        if(contains(valor_mensal, ','), translate(valor_mensal, ',.', '.'), valor_mensal),
        'R\$\s*', '', 'g') AS DECIMAL(18, 2)) AS valor_mensal,
    try_cast(regexp_extract(num_vidas, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS num_vidas,
    upper(trim(status, ' ')) AS status
FROM (SELECT DISTINCT * FROM raw_contratos)
