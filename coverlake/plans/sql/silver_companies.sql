WITH cleaned AS (
SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    upper(trim(translate(COLUMNS(['empresa_nome', 'setor', 'porte', 'uf']),
        'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
        'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' ')),
    CASE WHEN regexp_full_match(COLUMNS('^data_'), '\d{4}-\d\d-\d\d|\d\d(-\d\d-|/\d\d/)\d{4}')
        THEN try_strptime(COLUMNS('^data_'), ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END
FROM (SELECT DISTINCT * FROM raw_empresas)
), states(name, code) AS (VALUES
    ('ACRE', 'AC'), ('ALAGOAS', 'AL'), ('AMAPA', 'AP'), ('AMAZONAS', 'AM'), ('BAHIA', 'BA'),
    ('CEARA', 'CE'), ('DISTRITO FEDERAL', 'DF'), ('ESPIRITO SANTO', 'ES'), ('GOIAS', 'GO'),
    ('MARANHAO', 'MA'), ('MATO GROSSO', 'MT'), ('MATO GROSSO DO SUL', 'MS'),
    ('MINAS GERAIS', 'MG'), ('PARA', 'PA'), ('PARAIBA', 'PB'), ('PARANA', 'PR'),
    ('PERNAMBUCO', 'PE'), ('PIAUI', 'PI'), ('RIO DE JANEIRO', 'RJ'),
    ('RIO GRANDE DO NORTE', 'RN'), ('RIO GRANDE DO SUL', 'RS'), ('RONDONIA', 'RO'),
    ('RORAIMA', 'RR'), ('SANTA CATARINA', 'SC'), ('SAO PAULO', 'SP'), ('SERGIPE', 'SE'),
    ('TOCANTINS', 'TO')
)
SELECT cleaned.* REPLACE (coalesce(code, uf) AS uf) FROM cleaned LEFT JOIN states ON uf = name
