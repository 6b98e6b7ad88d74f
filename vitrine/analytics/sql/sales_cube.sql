SELECT
    ifnull(month, 'Total') AS sale_month,
    ifnull(categoria, 'Total') AS categoria,
    ifnull(canal_venda, 'Total') AS canal_venda,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    sum(quantidade)::BIGINT AS quantidade_total,
    count(*) AS total_vendas,
    count(DISTINCT id_cliente) AS total_clientes_unicos
FROM (SELECT *, strftime(data_venda, '%Y-%m') AS month FROM silver_vendas)
JOIN silver_produtos USING (id_produto)
GROUP BY CUBE (month, categoria, canal_venda)
HAVING count(*) > 0
