WITH usable AS (
    SELECT
        id_produto, categoria, preco_unitario, quantidade,
        median(preco_unitario::DECIMAL(18, 4)) OVER (PARTITION BY id_produto) AS middle
    FROM silver_vendas
    JOIN silver_produtos USING (id_produto)
    QUALIFY 3 * preco_unitario >= middle AND preco_unitario <= 3 * middle
),
centred AS (
    SELECT
        id_produto, categoria,
        ln(preco_unitario) - avg(ln(preco_unitario)) OVER product AS x,
        ln(quantidade) - avg(ln(quantidade)) OVER product AS y,
        preco_unitario > min(preco_unitario) OVER product AS varies
    FROM usable
    WINDOW product AS (PARTITION BY id_produto)
)
SELECT
    categoria,
    count(*) AS total_vendas,
    count(DISTINCT id_produto) AS total_produtos,
    if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY categoria
