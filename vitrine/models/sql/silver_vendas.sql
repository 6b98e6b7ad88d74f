SELECT DISTINCT ON (id_venda)
    *,
    (preco_unitario::DECIMAL(21, 2) * quantidade)::DECIMAL(21, 2) AS receita_total,
    if(preco_unitario < 100, 'barato', if(preco_unitario <= 500, 'medio', 'caro')) AS faixa_preco,
    data_venda::DATE AS data_da_venda,
    year(data_venda)::INT AS ano_venda,
    month(data_venda)::INT AS mes_venda,
    day(data_venda)::INT AS dia_venda,
    dayofweek(data_venda)::INT AS dia_semana,
    hour(data_venda)::INT AS hora_venda
FROM sale_versions
ORDER BY id_venda, data_venda DESC, id_cliente, id_produto, canal_venda, quantidade, preco_unitario
