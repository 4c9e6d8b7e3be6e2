SELECT c.*, sk_evento_saude, grupo_evento, flag_ps_evitavel
FROM silver_claims c
JOIN dim_event_kind k ON c.tipo_evento IS NOT DISTINCT FROM k.tipo_evento
    AND c.especialidade IS NOT DISTINCT FROM k.especialidade
