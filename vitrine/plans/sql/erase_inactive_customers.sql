WITH idle AS (
    SELECT id_cliente::VARCHAR AS id_cliente FROM clientes WHERE id_cliente IS NOT NULL
    EXCEPT SELECT id_cliente::VARCHAR FROM clientes WHERE data_cadastro >= '2024-01-01'
    EXCEPT SELECT id_cliente FROM silver_vendas WHERE data_venda >= '2024-01-01'
),
named AS (
    SELECT
        'clientes' AS model, id_cliente::VARCHAR AS id_cliente, nome_cliente,
        coalesce(data_cadastro < '2024-01-01', true) AS old
    FROM clientes
    UNION ALL SELECT 'silver_clientes', id_cliente, nome_cliente, false FROM silver_clientes
    UNION ALL SELECT 'gold_dim_clientes', id_cliente, nome_cliente, false FROM gold_dim_clientes
    UNION ALL
    SELECT 'gold_customer_success_clientes_segmentacao', cliente_id, nome_cliente, false
    FROM gold_customer_success_clientes_segmentacao
),
judged AS (
    SELECT *, if(id_cliente IS NULL, old, id_cliente IN (FROM idle)) AS inactive FROM named
)
SELECT
    model, id_cliente,
    if(inactive, if(model = 'clientes', NULL, 'NAO_INFORMADO'), nome_cliente) AS nome_cliente,
    inactive
FROM judged
