"""The data contract for the silver and gold models, defined as 64 data quality rules."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum

from vitrine.functions.labels import (
    CatalogueStatus,
    Channel,
    PricePosition,
    ProductBand,
)
from vitrine.functions.text import NOT_INFORMED
from vitrine.models.catalog import CUSTOMER_MART, PRICING_MART, SALES_MART

# Accepted sales channels.
CHANNELS = (*Channel, NOT_INFORMED)

# Single-column primary keys. The sales mart has a composite key and is not listed.
PRIMARY_KEYS = {
    "silver_clientes": "id_cliente",
    "silver_produtos": "id_produto",
    "silver_vendas": "id_venda",
    "silver_preco_competidores": "preco_competidor_key",
    "gold_dim_clientes": "id_cliente",
    "gold_dim_produtos": "id_produto",
    "gold_dim_datas": "data",
    "gold_dim_concorrentes": "concorrente_key",
    "gold_fct_vendas": "id_venda",
    "gold_fct_precos_competidores": "preco_competidor_key",
    CUSTOMER_MART: "cliente_id",
    PRICING_MART: "produto_id",
}


class CheckType(StrEnum):
    """Supported data quality check types."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"
    ACCEPTED_VALUES = "accepted_values"
    RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single column.

    Attributes:
        accepted: The allowed values, for ``ACCEPTED_VALUES``.
        parent: The model and column that the foreign key references, for ``RELATIONSHIPS``.
    """

    model: str
    column: str
    check: CheckType
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def _primary_key_rules(model: str) -> list[Rule]:
    return [
        Rule(model, PRIMARY_KEYS[model], CheckType.UNIQUE),
        *_not_null_rules(model, PRIMARY_KEYS[model]),
    ]


def _not_null_rules(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, column, CheckType.NOT_NULL) for column in columns]


def _foreign_key_rules(model: str, foreign_keys: Mapping[str, str]) -> list[Rule]:
    return _not_null_rules(model, *foreign_keys) + [
        Rule(
            model,
            column,
            CheckType.RELATIONSHIPS,
            parent=(parent, PRIMARY_KEYS[parent]),
        )
        for column, parent in foreign_keys.items()
    ]


def _accepted_values_rule(model: str, column: str, accepted: Iterable[str]) -> Rule:
    return Rule(model, column, CheckType.ACCEPTED_VALUES, accepted=tuple(accepted))


RULES = (
    *(rule for model in PRIMARY_KEYS for rule in _primary_key_rules(model)),
    *_not_null_rules("silver_clientes", "nome_cliente", "estado", "pais"),
    *_not_null_rules(
        "silver_produtos",
        "nome_produto",
        "categoria",
        "marca",
        "faixa_preco",
        "status_cadastro",
    ),
    *_not_null_rules(
        "silver_vendas",
        "data_da_venda",
        "canal_venda",
        "quantidade",
        "preco_unitario",
        "receita_total",
    ),
    *_not_null_rules(
        "silver_preco_competidores",
        "nome_concorrente",
        "preco_concorrente",
        "data_da_coleta",
    ),
    *_not_null_rules("gold_dim_concorrentes", "nome_concorrente"),
    *_not_null_rules(SALES_MART, "data_venda"),
    *_foreign_key_rules(
        "silver_vendas",
        {"id_cliente": "silver_clientes", "id_produto": "silver_produtos"},
    ),
    *_foreign_key_rules("silver_preco_competidores", {"id_produto": "silver_produtos"}),
    *_foreign_key_rules(
        "gold_fct_vendas",
        {
            "id_cliente": "gold_dim_clientes",
            "id_produto": "gold_dim_produtos",
            "data_venda": "gold_dim_datas",
        },
    ),
    *_foreign_key_rules(
        "gold_fct_precos_competidores",
        {
            "id_produto": "gold_dim_produtos",
            "concorrente_key": "gold_dim_concorrentes",
            "data_da_coleta": "gold_dim_datas",
        },
    ),
    _accepted_values_rule("silver_produtos", "faixa_preco", ProductBand),
    _accepted_values_rule("silver_produtos", "status_cadastro", CatalogueStatus),
    _accepted_values_rule("silver_vendas", "canal_venda", CHANNELS),
    _accepted_values_rule(PRICING_MART, "classificacao_preco", PricePosition),
)
