SELECT one.id_produto AS origin, other.id_produto AS target, count(*) AS shared
FROM basket_lines AS one
JOIN basket_lines AS other USING (basket)
WHERE origin <> target
GROUP BY ALL
