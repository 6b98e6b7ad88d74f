WITH cells AS (
    SELECT column_name, raw_value, trim(raw_value, ' ') AS cell
    FROM vendas_texto
        UNPIVOT (raw_value FOR column_name IN (data_venda, quantidade, preco_unitario))
)
SELECT column_name, raw_value, count(*) AS n_records
FROM cells
WHERE CASE column_name
    WHEN 'data_venda' THEN
        try_cast(cell AS TIMESTAMP) IS NULL OR cell LIKE '0000%'
        OR cell NOT SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?'
    WHEN 'quantidade' THEN
        try_cast(cell AS INT) IS NULL OR cell NOT SIMILAR TO '[+-]?\d+'
    ELSE
        try_cast(cell AS DECIMAL(10, 2)) IS NULL OR cell NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
END
GROUP BY ALL
