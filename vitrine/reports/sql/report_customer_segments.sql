SELECT
    segmento_cliente,
    count(*) AS total_clientes,
    sum(total_compras)::BIGINT AS total_compras,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    sum(receita_total)::DOUBLE / sum(total_compras) AS ticket_medio
FROM gold_customer_success_clientes_segmentacao
GROUP BY ALL
