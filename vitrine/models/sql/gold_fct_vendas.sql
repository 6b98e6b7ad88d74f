SELECT
    COLUMNS('^id_'), data_da_venda AS data_venda, canal_venda,
    quantidade, preco_unitario, receita_total, hora_venda
FROM silver_vendas
