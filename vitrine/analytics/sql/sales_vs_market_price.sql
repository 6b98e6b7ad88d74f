WITH offers AS (
    SELECT id_venda, arg_max(preco_concorrente, data_da_coleta) AS price
    FROM silver_vendas
    JOIN silver_preco_competidores USING (id_produto)
    WHERE data_da_coleta BETWEEN data_da_venda - 29 AND data_da_venda
    GROUP BY id_venda, nome_concorrente
)
SELECT
    id_venda, id_produto, preco_unitario,
    count(price) AS total_concorrentes,
    min(price) AS lowest_price,
    (100 * (preco_unitario - min(price)))::DOUBLE / min(price)::DOUBLE AS gap_pct
FROM silver_vendas
LEFT JOIN offers USING (id_venda)
GROUP BY 1, 2, 3
