SELECT
    id_venda, data_venda, id_cliente, id_produto, canal_venda,
    quantidade, preco_unitario, receita_total
FROM silver_vendas
