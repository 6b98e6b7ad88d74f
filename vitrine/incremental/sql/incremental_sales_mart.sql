WITH changed AS (
    (SELECT * FROM grown_silver_vendas EXCEPT SELECT * FROM silver_vendas)
    UNION ALL
    (SELECT * FROM silver_vendas EXCEPT SELECT * FROM grown_silver_vendas)
)
SELECT *, data_venda IN (SELECT data_da_venda FROM changed) AS date_touched
FROM grown_gold_sales_vendas_temporais
