SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    CASE WHEN regexp_full_match(data_evento, '\d{4}-\d\d-\d\d|\d\d(-\d\d-|/\d\d/)\d{4}')
        THEN try_strptime(data_evento, ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END AS data_evento,
    upper(trim(translate(COLUMNS(['tipo_evento', 'especialidade']),
        'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
        'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' ')),
    try_cast(regexp_replace(
        if(contains(valor_sinistro, ','), translate(valor_sinistro, ',.', '.'), valor_sinistro),
        'R\$\s*', '', 'g') AS DECIMAL(18, 2)) AS valor_sinistro
FROM (SELECT DISTINCT * FROM raw_utilizacao)
