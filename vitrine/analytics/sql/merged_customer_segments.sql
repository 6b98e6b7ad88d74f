SELECT
    group_id,
    count(*) AS buying_ids,
    sum(total_compras)::BIGINT AS total_compras,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    arg_max(segmento_cliente, receita_total) AS best_own_segment,
    if(sum(receita_total) < 5000, 'REGULAR', if(sum(receita_total) < 10000, 'TOP_TIER', 'VIP'))
        AS merged_segment
FROM gold_customer_success_clientes_segmentacao
JOIN duplicate_customer_groups ON id_cliente = cliente_id
GROUP BY group_id
HAVING buying_ids > 1
