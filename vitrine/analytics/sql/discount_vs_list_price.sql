SELECT DISTINCT ON (id_venda)
    id_venda, sale.id_produto, preco_unitario,
    preco_atual AS list_price,
    if(preco_atual > 0, (100 * (preco_atual - preco_unitario))::DOUBLE / preco_atual::DOUBLE, NULL)
        AS discount_pct
FROM silver_vendas AS sale
LEFT JOIN product_versions AS listed
    ON listed.id_produto = sale.id_produto AND data_criacao <= data_venda
ORDER BY id_venda, data_criacao DESC, nome_produto, categoria, marca, preco_atual
