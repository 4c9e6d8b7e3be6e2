SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    upper(trim(translate(operadora_nome,
        'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
        'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' ')) AS operadora_nome
FROM (SELECT DISTINCT * FROM raw_operadoras)
