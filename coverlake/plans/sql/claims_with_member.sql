SELECT f.*, k.* EXCLUDE sk_evento_saude, m.* EXCLUDE (sk_beneficiario, beneficiario_id)
FROM fact_claims f
JOIN dim_event_kind k USING (sk_evento_saude)
LEFT JOIN dim_member m USING (sk_beneficiario)
