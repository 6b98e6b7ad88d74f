WITH monthly AS (
    SELECT
        date_trunc('month', data_venda)::DATE AS sale_month, categoria, id_produto,
        sum(receita_total) AS revenue, sum(quantidade) AS units
    FROM silver_vendas
    JOIN silver_produtos USING (id_produto)
    GROUP BY ALL
)
SELECT
    sale_month, categoria,
    (rank() OVER (PARTITION BY sale_month, categoria ORDER BY revenue DESC, id_produto))::INT
        AS product_rank,
    id_produto,
    revenue::DECIMAL(31, 2) AS receita_total,
    units::BIGINT AS quantidade_total,
    revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY sale_month, categoria))::DOUBLE
        AS revenue_share
FROM monthly
QUALIFY product_rank <= 5
