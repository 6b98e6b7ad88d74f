SELECT
    id_venda, id_produto, data_da_venda AS data_venda, preco_unitario,
    count(*) AS cheaper_competitors,
    min(preco_concorrente) AS lowest_price
FROM silver_vendas
JOIN silver_preco_competidores USING (id_produto)
WHERE data_da_coleta = data_da_venda AND preco_concorrente < preco_unitario
GROUP BY ALL
