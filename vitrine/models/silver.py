"""Silver: typed, valid rows in standard spelling, one per natural key.

The order of the steps is part of the meaning. Prices are rounded before they are judged, so 0.004
is no price. Rows are judged before versions are compared, so a broken correction never hides the
good row before it.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, labels, money, text
from vitrine.functions.casts import to_compact_key
from vitrine.functions.keys import composite_key
from vitrine.functions.labels import CatalogueStatus, Channel
from vitrine.models.bronze import COLUMNS, ID_COLUMNS
from vitrine.operators.coercion import coerce
from vitrine.operators.dedup import Precedence, keep_latest
from vitrine.operators.joins import missing_keys
from vitrine.parameters import DEFAULTS, Parameters

# The published name of a product that is missing from the catalogue, before its id.
PLACEHOLDER_NAME = "Produto sem cadastro "

# The standard spelling of each text column.
TEXT_NORMALIZERS = {
    "vendas": {"canal_venda": partial(text.clean_slug, usual=tuple(Channel))},
    "clientes": {
        "nome_cliente": text.clean_text,
        "estado": text.clean_upper,
        "pais": text.clean_title,
    },
    "produtos": {
        "nome_produto": text.clean_text,
        "categoria": text.clean_upper,
        "marca": text.clean_upper,
    },
    "preco_competidores": {"nome_concorrente": text.clean_title},
}

LATEST_SALE = Precedence(
    key=("id_venda",),
    time="data_venda",
    ties=("id_cliente", "id_produto", "canal_venda", "quantidade", "preco_unitario"),
)
LATEST_CUSTOMER = Precedence(
    key=("id_cliente",), time="data_cadastro", ties=("nome_cliente", "estado", "pais")
)
# CADASTRADO sorts before INFERIDO, so even a record without a time beats a placeholder.
LATEST_PRODUCT = Precedence(
    key=("id_produto",),
    time="data_criacao",
    ties=("status_cadastro", "nome_produto", "categoria", "marca", "preco_atual"),
)
LATEST_OBSERVATION = Precedence(
    key=("preco_competidor_key",),
    time="data_coleta",
    ties=("nome_concorrente", "preco_concorrente"),
)
LATEST_COMPETITOR_PRICE = Precedence(
    key=("id_produto", "nome_concorrente"),
    time="data_coleta",
    ties=("preco_concorrente",),
)


def cast_columns(bronze: DataFrame, source: str) -> DataFrame:
    """All rows of a source with silver's types, except that integer ids are not text yet.

    Raises:
        MalformedValueError: Some value cannot be typed.
    """
    return coerce(
        bronze, COLUMNS[source] | dict.fromkeys(ID_COLUMNS[source], to_compact_key)
    )


def validation_conditions(
    source: str, values: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    """What a valid row of a source needs, by column, in the order in which faults are reported.

    Args:
        values: The typed value of each column, if the rows are not typed yet.
    """
    values = values or {name: F.col(name) for name in COLUMNS[source]}
    return {
        name: test(values[name]) for name, test in _VALIDATION_RULES[source].items()
    }


def is_valid(source: str) -> Column:
    """Whether a typed row of a source meets all its requirements; never null."""
    return reduce(operator.and_, validation_conditions(source).values())


def natural_key(source: str) -> list[Column]:
    """What the versions of one record have in common, among typed valid rows."""
    if source != "preco_competidores":
        return [F.col(ID_COLUMNS[source][0])]
    competitor = F.lower(text.clean_title("nome_concorrente"))
    return [F.col("id_produto"), competitor, F.col("data_coleta").cast("date")]


def sale_records(bronze: DataFrame) -> DataFrame:
    """Every valid version of a sale, in standard spelling. Integer sale ids are not text yet."""
    return _clean_records(bronze, "vendas", text_ids=["id_cliente", "id_produto"])


def sales(bronze: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """The latest valid version of each sale, with its revenue, price band and calendar parts."""
    return latest_sales(sale_records(bronze), parameters)


def latest_sales(records: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """The ``sales`` that follow from some ``sale_records``."""
    price = F.col("preco_unitario")
    day = F.col("data_venda").cast("date")
    return keep_latest(records, LATEST_SALE).withColumns(
        {
            "id_venda": F.col("id_venda").cast("string"),
            "receita_total": money.line_revenue(F.col("quantidade"), price),
            "faixa_preco": labels.sale_band(price, parameters),
            "data_da_venda": day,
            "ano_venda": F.year(day),
            "mes_venda": F.month(day),
            "dia_venda": F.dayofmonth(day),
            "dia_semana": dates.weekday_number(day),
            "hora_venda": F.hour("data_venda"),
        }
    )


def customer_records(bronze: DataFrame) -> DataFrame:
    """Every customer record that has an id, in standard spelling."""
    return _clean_records(bronze, "clientes", text_ids=["id_cliente"])


def customers(bronze: DataFrame) -> DataFrame:
    """The latest record of each customer. Buyers without a record are not inferred."""
    return keep_latest(customer_records(bronze), LATEST_CUSTOMER)


def product_records(bronze: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Every catalogue record that has an id, in standard spelling. Any price is accepted."""
    return _clean_records(bronze, "produtos", text_ids=["id_produto"]).withColumns(
        {
            "faixa_preco": labels.product_band(F.col("preco_atual"), parameters),
            "status_cadastro": F.lit(CatalogueStatus.CATALOGUED),
        }
    )


def catalogued_products(
    bronze: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """The latest record of each product in the catalogue."""
    return keep_latest(product_records(bronze, parameters), LATEST_PRODUCT)


def missing_products(bronze: DataFrame, mentions: Sequence[DataFrame]) -> DataFrame:
    """Each product that has no record, with its number of ``mentions`` in any raw rows."""
    ids = [coerce(rows, {"id_produto": to_compact_key}) for rows in (bronze, *mentions)]
    as_text = F.col("id_produto").cast("string")
    if len({rows.dtypes[0] for rows in ids}) > 1:
        ids = [rows.select(as_text) for rows in ids]
    return missing_keys(ids[0], ids[1:], "id_produto").withColumn("id_produto", as_text)


def inferred_products(bronze: DataFrame, mentions: Sequence[DataFrame]) -> DataFrame:
    """A placeholder record for each of the ``missing_products``."""
    unknown = F.lit(text.NOT_INFORMED)
    missing = missing_products(bronze, mentions).select("id_produto")
    return missing.withColumns(
        {
            "nome_produto": F.concat(F.lit(PLACEHOLDER_NAME), "id_produto"),
            "categoria": unknown,
            "marca": unknown,
            "preco_atual": F.lit(None).cast(money.PRICE),
            "data_criacao": F.lit(None).cast("timestamp_ntz"),
            "faixa_preco": unknown,
            "status_cadastro": F.lit(CatalogueStatus.INFERRED),
        }
    )


def products(
    bronze: DataFrame, mentions: Sequence[DataFrame], parameters: Parameters = DEFAULTS
) -> DataFrame:
    """The catalogue plus placeholders, so that every sale and observation finds its product."""
    return catalogued_products(bronze, parameters).unionByName(
        inferred_products(bronze, mentions)
    )


def price_records(bronze: DataFrame) -> DataFrame:
    """Every valid observation of a competitor's price, in standard spelling."""
    return _clean_records(bronze, "preco_competidores", text_ids=["id_produto"])


def competitor_names(bronze: DataFrame) -> DataFrame:
    """The names in ``price_records``, respelling each raw spelling once instead of once per row."""
    spellings = (
        _filter_valid_rows(bronze, "preco_competidores")
        .select("nome_concorrente")
        .distinct()
    )
    return _normalize_text(spellings, "preco_competidores")


def competitor_prices(bronze: DataFrame) -> DataFrame:
    """The last valid observation per product, competitor and day, with a hash of those as key."""
    observations = price_records(bronze).withColumns(
        {
            "competitor": F.lower("nome_concorrente"),
            "data_da_coleta": F.col("data_coleta").cast("date"),
        }
    )
    # Comparing the parts instead of their hash spares the hashing wherever the key is not read.
    # With the day first the rows come out in date order, so date filters skip most of each file.
    by_parts = replace(
        LATEST_OBSERVATION, key=("data_da_coleta", "id_produto", "competitor")
    )
    key = composite_key(
        F.col("id_produto"), F.col("competitor"), F.col("data_da_coleta")
    )
    return keep_latest(observations, by_parts).select(
        key.alias("preco_competidor_key"),
        *COLUMNS["preco_competidores"],
        "data_da_coleta",
    )


def _clean_records(
    bronze: DataFrame, source: str, text_ids: Sequence[str]
) -> DataFrame:
    ids = {name: F.col(name).cast("string") for name in text_ids}
    return _normalize_text(_filter_valid_rows(bronze, source), source).withColumns(ids)


def _filter_valid_rows(bronze: DataFrame, source: str) -> DataFrame:
    return cast_columns(bronze, source).where(is_valid(source))


def _normalize_text(rows: DataFrame, source: str) -> DataFrame:
    return rows.withColumns(
        {name: spell(name) for name, spell in TEXT_NORMALIZERS[source].items()}
    )


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _is_positive(value: Column) -> Column:
    return value.isNotNull() & (value > 0)


def _is_not_blank(value: Column) -> Column:
    return value.isNotNull() & text.is_not_blank(value)


_VALIDATION_RULES = {
    "vendas": {
        "id_venda": _is_not_null,
        "id_cliente": _is_not_null,
        "id_produto": _is_not_null,
        "data_venda": _is_not_null,
        "quantidade": _is_positive,
        "preco_unitario": _is_positive,
    },
    "clientes": {"id_cliente": _is_not_null},
    "produtos": {"id_produto": _is_not_null},
    "preco_competidores": {
        "id_produto": _is_not_null,
        "nome_concorrente": _is_not_blank,
        "data_coleta": _is_not_null,
        "preco_concorrente": _is_positive,
    },
}
