-- Only unknown channels and unknown customers survive cleaning.
SELECT
    'silver_vendas' AS model, 'canal_venda' AS column_name, 'accepted_values' AS check_name,
    canal_venda AS value, n_records
FROM check_accepted_values
UNION ALL
SELECT
    unnest(['silver_vendas', 'gold_fct_vendas']), 'id_cliente', 'relationships',
    id_cliente, count(*)
FROM check_relationships
GROUP BY id_cliente
