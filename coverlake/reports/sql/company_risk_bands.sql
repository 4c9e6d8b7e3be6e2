SELECT empresa_id, c.empresa_nome,
    nullif(regexp_extract(c.empresa_nome, 'EMPRESA[\s\v]+(\w+)[\s\v]+LTDA', 1), '') AS company_code,
    setor, porte, 100 * loss_ratio AS loss_pct,
    CASE WHEN loss_ratio >= 1 THEN 'critical' WHEN loss_ratio >= 0.7 THEN 'alert'
        WHEN loss_ratio < 0.7 THEN 'acceptable'
    END AS risk_band
FROM loss_ratio_by_company JOIN dim_company c USING (empresa_id)
