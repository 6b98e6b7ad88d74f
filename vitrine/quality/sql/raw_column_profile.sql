WITH cells AS (
    SELECT 'vendas' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vendas) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'clientes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'produtos', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM produtos) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'preco_competidores', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM preco_competidores)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name,
    rows_read AS row_count,
    rows_read - ifnull(sum(n), 0)::BIGINT AS null_count,
    ifnull(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    ifnull(max(n), 0) AS top_count,
    (max(length(cell)) FILTER (column_name NOT SIMILAR TO '(id|data|preco)_.*|quantidade'))::INT
        AS max_length
FROM source_columns
JOIN extract_load_raw USING (table_name)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, rows_read
