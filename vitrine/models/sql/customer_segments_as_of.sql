WITH spent AS (
    SELECT id_cliente, sum(receita_total) AS revenue, list(data_da_venda) AS days
    FROM silver_vendas
    WHERE data_venda < TIMESTAMP '2024-07-01'
    GROUP BY id_cliente
)
SELECT
    id_cliente AS cliente_id, nome_cliente, estado,
    revenue::DECIMAL(31, 2) AS receita_total,
    len(days) AS total_compras,
    revenue::DOUBLE / len(days) AS ticket_medio,
    list_min(days) AS primeira_compra,
    list_max(days) AS ultima_compra,
    if(revenue < 5000, 'REGULAR', if(revenue < 10000, 'TOP_TIER', 'VIP')) AS segmento_cliente,
    rank() OVER (ORDER BY revenue DESC, id_cliente) AS ranking_receita
FROM spent
LEFT JOIN silver_clientes USING (id_cliente)
