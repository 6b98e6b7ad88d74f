SELECT model, schema_name, row_count, receita_total::DECIMAL(31, 2) AS receita_total
FROM (
    SELECT table_name, 'raw', rows_read, NULL FROM extract_load_raw
    UNION ALL SELECT 'bronze_' || table_name, 'bronze', rows_read, NULL FROM extract_load_raw
    UNION ALL SELECT 'silver_clientes', 'silver', count(*), NULL FROM silver_clientes
    UNION ALL SELECT 'silver_produtos', 'silver', count(*), NULL FROM silver_produtos
    UNION ALL SELECT 'silver_preco_competidores', 'silver', count(*), NULL
        FROM silver_preco_competidores
    UNION ALL SELECT 'silver_vendas', 'silver', count(*), ifnull(sum(receita_total), 0)
        FROM silver_vendas
    UNION ALL SELECT 'gold_dim_clientes', 'gold', count(*), NULL FROM gold_dim_clientes
    UNION ALL SELECT 'gold_dim_produtos', 'gold', count(*), NULL FROM gold_dim_produtos
    UNION ALL SELECT 'gold_dim_datas', 'gold', count(*), NULL FROM gold_dim_datas
    UNION ALL SELECT 'gold_dim_concorrentes', 'gold', count(*), NULL FROM gold_dim_concorrentes
    UNION ALL SELECT 'gold_fct_precos_competidores', 'gold', count(*), NULL
        FROM gold_fct_precos_competidores
    UNION ALL SELECT 'gold_fct_vendas', 'gold', count(*), ifnull(sum(receita_total), 0)
        FROM gold_fct_vendas
    UNION ALL SELECT 'gold_sales_vendas_temporais', 'gold_sales',
        count(*), ifnull(sum(receita_total), 0) FROM gold_sales_vendas_temporais
    UNION ALL SELECT 'gold_customer_success_clientes_segmentacao', 'gold_cs',
        count(*), ifnull(sum(receita_total), 0) FROM gold_customer_success_clientes_segmentacao
    UNION ALL SELECT 'gold_pricing_precos_competitividade', 'gold_pricing',
        count(*), ifnull(sum(receita_total), 0) FROM gold_pricing_precos_competitividade
) AS sizes (model, schema_name, row_count, receita_total)
