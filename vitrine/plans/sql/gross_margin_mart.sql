WITH costs AS (
    SELECT id_produto::VARCHAR AS id_produto, data_custo, max(round(custo_unitario, 2)) AS cost
    FROM custos_produtos
    WHERE round(custo_unitario, 2) > 0 AND data_custo IS NOT NULL
    GROUP BY ALL
),
costed AS (
    SELECT DISTINCT ON (id_venda) sale.*, cost::DECIMAL(21, 2) AS cost
    FROM silver_vendas AS sale
    LEFT JOIN costs ON costs.id_produto = sale.id_produto AND data_custo <= data_venda
    ORDER BY id_venda, data_custo DESC
)
SELECT
    id_produto,
    date_trunc('month', data_da_venda)::DATE AS sale_month,
    categoria,
    sum(receita_total)::DECIMAL(31, 2) AS receita_total,
    coalesce(sum(receita_total) FILTER (cost IS NULL), 0)::DECIMAL(31, 2) AS uncosted_revenue,
    coalesce(sum(quantidade * cost), 0)::DECIMAL(31, 2) AS total_cost,
    coalesce(sum(receita_total - quantidade * cost), 0)::DECIMAL(31, 2) AS gross_margin,
    count(*) FILTER (preco_unitario < cost) AS sales_below_cost
FROM costed
JOIN silver_produtos USING (id_produto)
GROUP BY id_produto, sale_month, categoria
