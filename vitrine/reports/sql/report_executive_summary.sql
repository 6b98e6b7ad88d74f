WITH sold AS (
    SELECT
        ifnull(sum(receita_total), 0)::DOUBLE AS receita_total,
        ifnull(sum(quantidade), 0)::DOUBLE AS quantidade_total,
        count(*)::DOUBLE AS total_vendas,
        sum(receita_total)::DOUBLE / count(*) AS ticket_medio
    FROM silver_vendas
),
buyers AS (
    SELECT
        count(*)::DOUBLE AS total_clientes,
        (count(*) FILTER (segmento_cliente = 'VIP'))::DOUBLE AS clientes_vip,
        ifnull(sum(receita_total) FILTER (segmento_cliente = 'VIP'), 0)::DOUBLE AS receita_vip
    FROM gold_customer_success_clientes_segmentacao
),
priced AS (
    SELECT
        count(*)::DOUBLE AS total_produtos,
        (count(*) FILTER (nosso_preco > preco_maximo_concorrentes))::DOUBLE AS mais_caros_que_todos,
        ifnull(sum(receita_total) FILTER (nosso_preco > preco_maximo_concorrentes), 0)::DOUBLE
            AS receita_mais_caros,
        (count(*) FILTER (sem_dados_concorrente))::DOUBLE AS sem_dados_concorrente
    FROM gold_pricing_precos_competitividade
)
SELECT 'vendas' AS area, * FROM sold UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'clientes', * FROM buyers UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'pricing', * FROM priced UNPIVOT (value FOR metric IN (COLUMNS(*)))
