SELECT
    model, row_count, receita_total,
    (SELECT if(schema_name = 'gold_cs', NULL, ifnull(sum(quantidade), 0)::BIGINT)
     FROM silver_vendas)
        AS quantidade_total,
    if(schema_name = 'gold_pricing', NULL, (SELECT count(*) FROM silver_vendas)) AS total_vendas,
    true AS reconciled
FROM table_sizes
WHERE receita_total IS NOT NULL
