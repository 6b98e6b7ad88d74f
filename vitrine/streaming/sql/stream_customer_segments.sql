SELECT cliente_id, estado, receita_total, total_compras, ultima_compra, segmento_cliente
FROM gold_customer_success_clientes_segmentacao
