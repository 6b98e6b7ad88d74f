SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_compras) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY receita_total) - 1) // count(*) OVER ())::INT
        AS monetary_score
FROM buyer_behaviour
