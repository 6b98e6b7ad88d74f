WITH monthly AS (
    SELECT
        id_produto, categoria,
        date_trunc('month', data_da_venda)::DATE AS sale_month,
        count(*) AS sales,
        sum(receita_total)::DOUBLE / sum(quantidade) AS price
    FROM silver_vendas
    JOIN silver_produtos USING (id_produto)
    GROUP BY ALL
),
votes AS (
    SELECT
        later.*,
        floor(ln(later.price / earlier.price) * 10000 + 0.5) AS steps,
        unnest(range(least(later.sales, earlier.sales)))
    FROM monthly AS later
    JOIN monthly AS earlier
        ON earlier.id_produto = later.id_produto
        AND earlier.sale_month + INTERVAL 1 MONTH = later.sale_month
),
links AS (
    SELECT
        categoria, sale_month,
        count(DISTINCT id_produto) AS products,
        exp(median(steps) / 10000) AS monthly_factor
    FROM votes
    GROUP BY ALL
),
months AS (
    SELECT
        categoria,
        unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE
            AS sale_month
    FROM monthly
    GROUP BY categoria
)
SELECT
    categoria, sale_month,
    coalesce(products, 0) AS total_produtos,
    monthly_factor,
    100 * product(coalesce(monthly_factor, 1)) OVER so_far AS price_index,
    CASE
        WHEN row_number() OVER so_far = 1 THEN 'base'
        WHEN products IS NULL THEN 'broken'
        ELSE 'matched'
    END AS link
FROM months
LEFT JOIN links USING (categoria, sale_month)
WINDOW so_far AS (PARTITION BY categoria ORDER BY sale_month)
