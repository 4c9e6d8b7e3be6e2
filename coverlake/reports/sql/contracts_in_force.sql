SELECT * FROM broker_contracts
WHERE vigencia_inicio <= DATE '2025-06-30' AND vigencia_fim >= DATE '2025-04-01'
