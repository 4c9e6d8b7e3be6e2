SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    upper(trim(translate(COLUMNS(['plano_nome', 'segmentacao', 'acomodacao', 'coparticipacao']),
        'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
        'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' ')),
    try_cast(regexp_replace(
        if(contains(preco_vida_mes, ','), translate(preco_vida_mes, ',.', '.'), preco_vida_mes),
        'R\$\s*', '', 'g') AS DECIMAL(18, 2)) AS preco_vida_mes
FROM (SELECT DISTINCT * FROM raw_planos)
