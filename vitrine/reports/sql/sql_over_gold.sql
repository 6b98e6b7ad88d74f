SELECT
    ifnull(estado, 'NAO_INFORMADO') AS estado,
    categoria,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    count(*) AS total_vendas,
    count(DISTINCT id_cliente) AS total_clientes_unicos
FROM silver_vendas
JOIN silver_produtos USING (id_produto)
LEFT JOIN silver_clientes USING (id_cliente)
WHERE canal_venda = 'ecommerce' AND ano_venda = 2024
GROUP BY ALL
