SELECT
    ranking_receita, cliente_id, nome_cliente, estado,
    receita_total, total_compras, segmento_cliente
FROM gold_customer_success_clientes_segmentacao
WHERE ranking_receita <= 10
