WITH counts AS (SELECT id_produto, count(*) AS baskets FROM basket_lines GROUP BY ALL)
SELECT
    origin AS product_a, target AS product_b,
    shared AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
    shared / a.baskets AS confidence,
    shared * (SELECT count(DISTINCT basket) FROM basket_lines) / (a.baskets * b.baskets) AS lift
FROM shared_baskets
JOIN counts AS a ON a.id_produto = origin
JOIN counts AS b ON b.id_produto = target
WHERE origin < target AND shared >= 2
