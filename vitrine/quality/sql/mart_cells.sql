-- Every value of the three marts as text, by model, row and column.
WITH documents (model, row_key, document) AS (
    SELECT 'gold_sales_vendas_temporais', data_venda || ' ' || hora_venda, to_json(mart)
    FROM gold_sales_vendas_temporais AS mart
    UNION ALL
    SELECT 'gold_customer_success_clientes_segmentacao', cliente_id, to_json(mart)
    FROM gold_customer_success_clientes_segmentacao AS mart
    UNION ALL
    SELECT 'gold_pricing_precos_competitividade', produto_id, to_json(mart)
    FROM gold_pricing_precos_competitividade AS mart
)
SELECT model, row_key, column_name, document ->> column_name AS value
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
