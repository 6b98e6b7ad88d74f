"""Model registry: published table names, their dependencies, and lookup by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.errors import SettingsError, SourceError
from vitrine.functions.labels import CatalogueStatus
from vitrine.models import bronze, dimensional, marts, silver
from vitrine.operators.dedup import keep_latest
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.scratch import checkpoint
from vitrine.sources.files import SOURCES, read_source
from vitrine.sources.warehouse import RAW, Warehouse

SALES_MART = "gold_sales_vendas_temporais"
CUSTOMER_MART = "gold_customer_success_clientes_segmentacao"
PRICING_MART = "gold_pricing_precos_competitividade"

# Audit column added to materialized silver tables.
BUILD_TIME_COLUMN = "silver_processado_em"


@dataclass(frozen=True)
class Model:
    """A model's target schema, dependencies and build function.

    Attributes:
        inputs: The names of the upstream raw tables or models.
        date_column: The optional partition column for large models.
    """

    schema: str
    inputs: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    date_column: str | None = None

    @property
    def layer(self) -> str:
        """The medallion layer: ``bronze``, ``silver`` or ``gold``. All mart schemas are gold."""
        return self.schema.partition("_")[0]


def _bronze_model(source: str) -> Model:
    return Model(
        "bronze", (source,), lambda t: bronze.select_expected_columns(t[source], source)
    )


def _simple_model(
    schema: str,
    build: Callable[..., DataFrame],
    *inputs: str,
    date_column: str | None = None,
) -> Model:
    """Define a model that depends only on its input tables."""
    return Model(
        schema, inputs, lambda t: build(*(t[name] for name in inputs)), date_column
    )


BRONZE = {f"bronze_{source}": _bronze_model(source) for source in SOURCES}

SILVER = {
    "silver_vendas": Model(
        "silver",
        ("bronze_vendas",),
        lambda t: silver.sales(t["bronze_vendas"], t.parameters),
        "data_da_venda",
    ),
    "silver_clientes": _simple_model("silver", silver.customers, "bronze_clientes"),
    "silver_produtos": Model(
        "silver",
        ("bronze_produtos", "bronze_vendas", "bronze_preco_competidores"),
        lambda t: silver.products(
            t["bronze_produtos"],
            [t["bronze_vendas"], t["bronze_preco_competidores"]],
            t.parameters,
        ),
    ),
    "silver_preco_competidores": _simple_model(
        "silver",
        silver.competitor_prices,
        "bronze_preco_competidores",
        date_column="data_da_coleta",
    ),
}

STAR_SCHEMA = {
    "gold_dim_clientes": _simple_model(
        "gold", dimensional.customer_dimension, "silver_clientes"
    ),
    "gold_dim_produtos": _simple_model(
        "gold", dimensional.product_dimension, "silver_produtos"
    ),
    "gold_dim_datas": Model(
        "gold",
        ("silver_vendas", "silver_preco_competidores"),
        lambda t: dimensional.date_dimension(
            t["silver_vendas"], t.prices_seen(), t.parameters
        ),
    ),
    "gold_dim_concorrentes": Model(
        "gold",
        ("silver_preco_competidores",),
        lambda t: dimensional.competitor_dimension(t.competitor_names()),
    ),
    "gold_fct_vendas": _simple_model(
        "gold", dimensional.sales_fact, "silver_vendas", date_column="data_venda"
    ),
    "gold_fct_precos_competidores": _simple_model(
        "gold",
        dimensional.price_fact,
        "silver_preco_competidores",
        date_column="data_da_coleta",
    ),
}

MARTS = {
    SALES_MART: _simple_model("gold_sales", marts.hourly_sales, "gold_fct_vendas"),
    CUSTOMER_MART: Model(
        "gold_cs",
        ("gold_fct_vendas", "gold_dim_clientes"),
        lambda t: marts.customer_segmentation(
            t["gold_fct_vendas"], t["gold_dim_clientes"], t.parameters
        ),
    ),
    PRICING_MART: Model(
        "gold_pricing",
        ("gold_dim_produtos", "gold_fct_precos_competidores", "gold_fct_vendas"),
        lambda t: marts.price_competitiveness(
            t["gold_dim_produtos"], t.daily_prices(), t["gold_fct_vendas"]
        ),
    ),
}

# Each model depends only on raw tables and models from earlier stages.
STAGES = (BRONZE, SILVER, STAR_SCHEMA, MARTS)
MODELS = {name: model for stage in STAGES for name, model in stage.items()}
GOLD = {**STAR_SCHEMA, **MARTS}
STORED_MODELS = {**SILVER, **GOLD}

# Layer and tag selectors, each of which expands to a group of models.
SELECTORS = {
    **dict.fromkeys(("bronze", "raw"), BRONZE),
    **dict.fromkeys(("silver", "cleaned"), SILVER),
    "dimensional": STAR_SCHEMA,
    **dict.fromkeys(("marts", "mart", "kpi", "metrics"), MARTS),
    "gold": GOLD,
}


def select_models(selectors: Collection[str]) -> list[str]:
    """Resolve model names, layers and tags to a list of model names in build order."""
    if unknown := sorted(set(selectors) - MODELS.keys() - SELECTORS.keys()):
        raise SettingsError(f"unknown models: {', '.join(unknown)}")
    selected = {
        name for selector in selectors for name in SELECTORS.get(selector, [selector])
    }
    return [name for name in MODELS if name in selected]


class Tables:
    """Looks up raw tables and models by name, building unmaterialized models on demand."""

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Callable[[], DataFrame]],
        parameters: Parameters = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.parameters = parameters
        self._readers = dict(readers)
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        parameters: Parameters = DEFAULTS,
    ) -> Tables:
        """Create an instance that builds models from the given DataFrames, from any source."""
        return cls(spark, {}, parameters).including(tables)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, parameters: Parameters = DEFAULTS
    ) -> Tables:
        """Create an instance that builds models directly from a folder of source files."""
        readers = {
            name: cache(partial(read_source, spark, folder, name)) for name in SOURCES
        }
        return cls(spark, readers, parameters)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, parameters: Parameters = DEFAULTS
    ) -> Tables:
        """Create an instance that reads the tables published in a warehouse."""
        schemas = dict.fromkeys(SOURCES, RAW)
        schemas |= {name: model.schema for name, model in STORED_MODELS.items()}
        readers = {
            name: partial(warehouse.table, schema, name)
            for name, schema in schemas.items()
        }
        return cls(warehouse.spark, readers, parameters)

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_stored(name):
            df = self._readers[name]()
            return df.drop(BUILD_TIME_COLUMN) if name in SILVER else df
        if name not in MODELS:
            raise SourceError(f"table {name} is not available here")
        if name not in self._derived:
            self._derived[name] = MODELS[name].build(self)
        return self._derived[name]

    def is_stored(self, name: str) -> bool:
        """Return whether a table is materialized, so reading it requires only a scan."""
        return name in self._readers

    def including(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a copy that treats the given DataFrames as materialized tables."""
        readers = {name: partial(overrides.get, name) for name in overrides}
        return Tables(self.spark, self._readers | readers, self.parameters)

    def with_parameters(self, parameters: Parameters) -> Tables:
        """Return a copy that builds derived models with the given parameters."""
        return Tables(self.spark, self._readers, parameters)

    def sharing(self, *names: str) -> Tables:
        """Return a copy with the named models checkpointed for reuse, unless materialized."""
        derived = [name for name in names if not self.is_stored(name)]
        return self.including(
            run_concurrently(self.spark, derived, lambda name: checkpoint(self[name]))
        )

    def reusable(
        self, name: str, *columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Filter and project a model, checkpointing for reuse unless the model is materialized."""
        df = self[name].where(where).select(*columns)
        return df if self.is_stored(name) else checkpoint(df)

    def catalogue(self) -> DataFrame:
        """Return catalogued products, avoiding the two fact table scans that placeholders need."""
        if not self.is_stored("silver_produtos"):
            return silver.catalogued_products(self["bronze_produtos"], self.parameters)
        return self["silver_produtos"].where(
            F.col("status_cadastro") == CatalogueStatus.CATALOGUED
        )

    def prices_seen(self) -> DataFrame:
        """Return valid price observations, possibly several per day, for callers that aggregate."""
        if self.is_stored("silver_preco_competidores"):
            return self["silver_preco_competidores"].select(
                *bronze.COLUMNS["preco_competidores"]
            )
        return silver.price_records(self["bronze_preco_competidores"])

    def daily_prices(self) -> DataFrame:
        """Return daily prices for callers that need a competitor key but not a hashed one."""
        if self.is_stored("gold_fct_precos_competidores"):
            return self["gold_fct_precos_competidores"]
        prices = self["silver_preco_competidores"]
        return prices.withColumn("concorrente_key", F.lower("nome_concorrente"))

    def latest_prices(self) -> DataFrame:
        """Return the latest price for each product and competitor."""
        return keep_latest(self.prices_seen(), silver.LATEST_COMPETITOR_PRICE)

    def competitor_names(self) -> DataFrame:
        """Return cleaned names of competitors with a valid price, possibly with duplicates."""
        if self.is_stored("silver_preco_competidores"):
            return self["silver_preco_competidores"].select("nome_concorrente")
        return silver.competitor_names(self["bronze_preco_competidores"])

    def buyers(self) -> DataFrame:
        """Return the customer mart without the revenue rank, which is expensive to compute."""
        if self.is_stored(CUSTOMER_MART):
            return self[CUSTOMER_MART].drop("ranking_receita")
        totals = marts.customer_totals(self["gold_fct_vendas"], self.parameters)
        return marts.segment_customers(
            totals, self["gold_dim_clientes"], self.parameters
        )


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder of source files as ``Tables``, or return an existing instance unchanged."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)
