SELECT
    try_cast(regexp_replace(COLUMNS('_id$'), '[^0-9]', '', 'g') AS BIGINT),
    CASE upper(trim(sexo, ' '))
        WHEN 'FEMININO' THEN 'F' WHEN 'MASCULINO' THEN 'M' ELSE upper(trim(sexo, ' '))
    END AS sexo,
    upper(trim(tipo_beneficiario, ' ')) AS tipo_beneficiario,
    CASE WHEN regexp_full_match(COLUMNS('^data_'), '\d{4}-\d\d-\d\d|\d\d(-\d\d-|/\d\d/)\d{4}')
        THEN try_strptime(COLUMNS('^data_'), ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END
FROM (SELECT DISTINCT * FROM raw_beneficiarios)
