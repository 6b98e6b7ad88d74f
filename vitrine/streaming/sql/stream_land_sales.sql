SELECT
    ifnull(data_venda::DATE::VARCHAR, 'NAO_INFORMADO') AS sale_date,
    count(*) FILTER (NOT rejected) AS rows_landed,
    count(*) FILTER (rejected) AS rows_invalid
FROM (
    SELECT data_venda, false AS rejected FROM vendas
    UNION ALL SELECT data_venda, true FROM quarantine_sales
)
GROUP BY ALL
