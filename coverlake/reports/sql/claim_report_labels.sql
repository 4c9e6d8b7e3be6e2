WITH labels AS (
    SELECT label,
        CASE label WHEN 'INTERNACAO' THEN 'Internação' WHEN 'EXAME DE IMAGEM' THEN 'Exame de imagem'
            WHEN 'CLINICA GERAL' THEN 'Clínica geral'
            ELSE coalesce(array_to_string([
                if(word IN ('de', 'da', 'do'), word, upper(word[1]) || word[2:])
                FOR word IN regexp_split_to_array(lower(label), '[\s\v]') IF word <> ''
            ], ' '), '')
        END AS shown
    FROM (SELECT DISTINCT unnest([tipo_evento, especialidade]) AS label FROM silver_claims)
)
SELECT evento_id, t.shown AS type_label, s.shown AS specialty_label,
    strftime(data_evento, '%d/%m') AS day_label,
    if(valor_sinistro < 0, '-', '')
        || replace(format('{:,}', trunc(abs(valor_sinistro))::BIGINT), ',', '.')
        || ',' || right(valor_sinistro::TEXT, 2) AS amount_label
FROM silver_claims
LEFT JOIN labels t ON t.label = tipo_evento
LEFT JOIN labels s ON s.label = especialidade
