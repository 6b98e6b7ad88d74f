WITH products AS (
    SELECT
        categoria,
        sum(receita_total) FILTER (ano_venda = 2023) AS r0,
        sum(receita_total) FILTER (ano_venda = 2024) AS r1,
        sum(quantidade) FILTER (ano_venda = 2023) AS q0,
        sum(quantidade) FILTER (ano_venda = 2024) AS q1
    FROM silver_vendas
    JOIN silver_produtos USING (id_produto)
    WHERE ano_venda IN (2023, 2024)
    GROUP BY categoria, id_produto
)
SELECT
    categoria,
    ifnull(sum(r0), 0)::DECIMAL(31, 2) AS revenue_before,
    ifnull(sum((q1 - q0) * r0::DOUBLE / q0), 0) AS volume_effect,
    ifnull(sum((r1::DOUBLE / q1 - r0::DOUBLE / q0) * q1), 0) AS price_effect,
    ifnull(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(31, 2) AS new_products,
    ifnull(-sum(r0) FILTER (r1 IS NULL), 0)::DECIMAL(31, 2) AS dropped_products,
    ifnull(sum(r1), 0)::DECIMAL(31, 2) AS revenue_after
FROM products
GROUP BY categoria
