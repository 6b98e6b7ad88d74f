SELECT estado, count(*) AS total_clientes, sum(receita_total)::DECIMAL(31, 2) AS receita_total
FROM gold_customer_success_clientes_segmentacao
GROUP BY ALL
