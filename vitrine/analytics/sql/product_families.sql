WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS origin, unnest([product_b, product_a]) AS target
    FROM products_bought_together
    WHERE 20 * baskets_both >= greatest(baskets_a, baskets_b)
),
reached (id_produto, origin) AS (
    SELECT id_produto, id_produto FROM basket_lines
    UNION SELECT id_produto, target FROM reached JOIN links USING (origin)
)
SELECT id_produto, min(origin) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
