SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    upper(trim(translate(COLUMNS(['corretor_nome', 'regiao', 'senioridade']),
        'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
        'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' ')),
    CASE WHEN regexp_full_match(data_admissao, '\d{4}-\d\d-\d\d|\d\d(-\d\d-|/\d\d/)\d{4}')
        THEN try_strptime(data_admissao, ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END AS data_admissao
FROM (SELECT DISTINCT * FROM raw_corretores)
