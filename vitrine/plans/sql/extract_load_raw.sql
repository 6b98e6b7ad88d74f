SELECT table_name, n AS rows_read, n AS rows_loaded, column_count
FROM (
    SELECT 'vendas', count(*), 7 FROM vendas
    UNION ALL SELECT 'clientes', count(*), 5 FROM clientes
    UNION ALL SELECT 'produtos', count(*), 6 FROM produtos
    UNION ALL SELECT 'preco_competidores', count(*), 4 FROM preco_competidores
) AS sizes (table_name, n, column_count)
