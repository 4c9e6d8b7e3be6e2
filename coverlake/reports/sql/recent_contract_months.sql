SELECT * FROM fact_contract_month WHERE ano_mes BETWEEN '2024-07' AND '2025-06'
