SELECT *, count(*) AS n_records
FROM (
    SELECT 'vendas', id_venda FROM vendas
    UNION ALL SELECT 'clientes', id_cliente FROM clientes
    UNION ALL SELECT 'produtos', id_produto FROM produtos
) AS ids (table_name, id_value)
GROUP BY ALL
HAVING count(id_value) > 1
