WITH rejected (table_name, rejected_rows) AS (
    SELECT 'vendas', count(*) FROM quarantine_sales
    UNION ALL SELECT 'clientes', count(*) FROM clientes WHERE id_cliente IS NULL
    UNION ALL SELECT 'produtos', count(*) FROM produtos WHERE id_produto IS NULL
    UNION ALL SELECT 'preco_competidores', count(*) FROM preco_competidores
    WHERE id_produto IS NULL OR data_coleta IS NULL
        OR ifnull(trim(nome_concorrente, ' '), '') = '' OR ifnull(preco_concorrente, 0) < 0.005
),
cleaned (table_name, inferred_rows, silver_rows) AS (
    SELECT 'vendas', 0, count(*) FROM silver_vendas
    UNION ALL SELECT 'clientes', 0, count(*) FROM silver_clientes
    UNION ALL SELECT 'produtos', count(*) FILTER (status_cadastro = 'INFERIDO'), count(*)
        FROM silver_produtos
    UNION ALL SELECT 'preco_competidores', 0, count(*) FROM silver_preco_competidores
)
SELECT
    table_name, rows_read AS raw_rows, rejected_rows,
    rows_read - rejected_rows - (silver_rows - inferred_rows) AS superseded_rows,
    silver_rows - inferred_rows AS kept_rows,
    inferred_rows, silver_rows
FROM extract_load_raw
JOIN rejected USING (table_name)
JOIN cleaned USING (table_name)
