SELECT merged.*, earlier.segmento_cliente AS previous_segment
FROM grown_gold_customer_success_clientes_segmentacao AS merged
LEFT JOIN gold_customer_success_clientes_segmentacao AS earlier USING (cliente_id)
