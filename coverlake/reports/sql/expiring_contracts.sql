SELECT contrato_id, if(vigencia_fim <= DATE '2025-06-30', 'past', 'next') AS direction,
    * EXCLUDE contrato_id
FROM broker_contracts
WHERE vigencia_fim BETWEEN DATE '2025-06-01' AND DATE '2025-07-30'
