WITH moves AS (
    SELECT id_produto, nome_concorrente, first_date, if(change_pct < 0, 'cut', 'rise') AS direction
    FROM competitor_price_periods
    WHERE change_pct IS NOT NULL
),
judged AS (
    SELECT
        own.*,
        count(*) FILTER (own.first_date - other.first_date BETWEEN 1 AND 7) > 0 AS follows,
        count(*) FILTER (other.first_date - own.first_date BETWEEN 1 AND 7) > 0 AS followed
    FROM moves AS own
    LEFT JOIN moves AS other
        ON other.id_produto = own.id_produto AND other.direction = own.direction
        AND other.nome_concorrente <> own.nome_concorrente
    GROUP BY ALL
)
SELECT
    nome_concorrente, direction,
    count(*) AS moves,
    count(*) FILTER (followed AND NOT follows) AS led,
    count(*) FILTER (follows) AS joined,
    count(*) FILTER (NOT followed AND NOT follows) AS alone
FROM judged
GROUP BY ALL
