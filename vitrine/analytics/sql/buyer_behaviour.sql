SELECT
    id_cliente AS cliente_id,
    (max(max(data_da_venda)) OVER () - max(data_da_venda))::INT AS recency_days,
    count(*) AS total_compras,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total
FROM silver_vendas
GROUP BY id_cliente
