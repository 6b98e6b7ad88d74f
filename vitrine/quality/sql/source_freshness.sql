WITH times (table_name, moment) AS (
    SELECT 'vendas', data_venda FROM vendas
    UNION ALL SELECT 'clientes', data_cadastro FROM clientes
    UNION ALL SELECT 'produtos', data_criacao FROM produtos
    UNION ALL SELECT 'preco_competidores', data_coleta FROM preco_competidores
),
steps AS (
    SELECT
        *,
        moment::DATE - lag(moment::DATE) OVER (PARTITION BY table_name ORDER BY moment) AS step
    FROM times
)
SELECT
    table_name,
    min(moment) AS first_time,
    max(moment) AS last_time,
    count(DISTINCT moment::DATE) AS days_with_rows,
    ifnull(last_time::DATE - first_time::DATE + 1 - days_with_rows, 0) AS days_without_rows,
    greatest(max(step) - 1, 0)::INT AS longest_gap_days,
    count(*) - count(moment) AS undated_rows
FROM steps
GROUP BY table_name
