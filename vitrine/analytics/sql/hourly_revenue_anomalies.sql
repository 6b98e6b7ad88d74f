WITH judged AS (
    SELECT unnest(generate_series(
        (min(data_da_venda) + 56)::TIMESTAMP, max(data_da_venda) + INTERVAL 23 HOUR, INTERVAL 1 HOUR
    )) AS slot
    FROM silver_vendas
),
hourly AS (
    SELECT date_trunc('hour', data_venda) AS sold_in, sum(receita_total) AS revenue
    FROM silver_vendas
    GROUP BY ALL
),
compared AS (
    SELECT
        slot,
        max(ifnull(revenue, 0)) FILTER (weeks = 0) AS own,
        list_sort(list(ifnull(revenue, 0)) FILTER (weeks > 0))[4:5].list_sum() AS twice_median
    FROM (SELECT slot, unnest(range(9)) AS weeks FROM judged)
    LEFT JOIN hourly ON sold_in = slot - to_days(7 * weeks::INT)
    GROUP BY slot
)
SELECT
    slot::DATE AS data_venda,
    hour(slot)::INT AS hora_venda,
    own::DECIMAL(31, 2) AS receita_total,
    twice_median::DOUBLE / 2 AS baseline,
    CASE WHEN 2 * own > 3 * twice_median THEN 'high' WHEN 6 * own < twice_median THEN 'low' END
        AS direction
FROM compared
WHERE twice_median > 0 AND direction IS NOT NULL
