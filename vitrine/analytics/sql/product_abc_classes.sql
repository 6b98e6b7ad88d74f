WITH ranked AS (
    SELECT
        id_produto,
        sum(receita_total) AS revenue,
        rank() OVER by_revenue AS place,
        sum(sum(receita_total)) OVER by_revenue AS cumulative,
        sum(sum(receita_total)) OVER () AS total
    FROM silver_vendas
    GROUP BY id_produto
    WINDOW by_revenue AS (ORDER BY sum(receita_total) DESC, id_produto)
)
SELECT
    id_produto,
    revenue::DECIMAL(31, 2) AS receita_total,
    place AS ranking_receita,
    cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (cumulative - revenue) < 80 * total THEN 'A'
        WHEN 100 * (cumulative - revenue) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
