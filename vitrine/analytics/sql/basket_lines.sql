SELECT DISTINCT id_cliente || '@' || data_venda AS basket, id_produto FROM silver_vendas
