WITH labels (table_name, column_name, cell) AS (
    SELECT 'vendas', 'canal_venda', canal_venda FROM vendas
    UNION ALL SELECT 'clientes', 'estado', estado FROM clientes
    UNION ALL SELECT 'clientes', 'pais', pais FROM clientes
    UNION ALL SELECT 'produtos', 'categoria', categoria FROM produtos
    UNION ALL SELECT 'preco_competidores', 'nome_concorrente', nome_concorrente
        FROM preco_competidores
),
amounts (table_name, column_name, cell) AS (
    SELECT 'vendas', 'quantidade', quantidade FROM vendas
    UNION ALL SELECT 'vendas', 'preco_unitario', round(preco_unitario, 2) FROM vendas
    UNION ALL SELECT 'produtos', 'preco_atual', round(preco_atual, 2) FROM produtos
    UNION ALL SELECT 'preco_competidores', 'preco_concorrente', round(preco_concorrente, 2)
        FROM preco_competidores
)
SELECT table_name, labels.column_name, ifnull(cleaned_value, cell) AS class, count(*) AS n
FROM labels
LEFT JOIN spelling_variants AS respelt
    ON respelt.column_name = labels.column_name AND (raw_value) IS NOT DISTINCT FROM (cell)
GROUP BY ALL
UNION ALL
SELECT
    table_name, column_name,
    (CASE WHEN cell < 1 THEN 0 ELSE 2 ** floor(log2(cell)) END)::BIGINT::VARCHAR, count(*)
FROM amounts
GROUP BY ALL
