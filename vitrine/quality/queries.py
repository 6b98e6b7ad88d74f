"""Data quality reports over a folder of source files or published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.functions import money
from vitrine.functions.casts import to_wall_clock
from vitrine.incremental.store import Store
from vitrine.models import dimensional, silver
from vitrine.models.bronze import COLUMNS, TIME_COLUMNS
from vitrine.models.catalog import MARTS, STORED_MODELS, Source, Tables, open_tables
from vitrine.operators.coercion import coerce, malformed_values
from vitrine.operators.frames import union_all
from vitrine.plans.transform import QUARANTINE, publish
from vitrine.quality import audits, checks, monitoring
from vitrine.quality.comparison import compare_models
from vitrine.quality.report import evaluate_rules, find_violations
from vitrine.quality.rules import CHANNELS
from vitrine.sources.files import DELTA_SUFFIX, SOURCES, read_source, read_sources
from vitrine.sources.warehouse import Warehouse, get_or_create_warehouse

_RAW_ID_COLUMNS = {
    "vendas": "id_venda",
    "clientes": "id_cliente",
    "produtos": "id_produto",
}

_RECORD_BUILDERS = {
    "vendas": silver.sale_records,
    "clientes": silver.customer_records,
    "produtos": silver.product_records,
    "preco_competidores": silver.price_records,
}

# The (categorical, numeric) columns whose distributions should be stable between deliveries.
_DRIFT_COLUMNS = {
    "vendas": (["canal_venda"], ["quantidade", "preco_unitario"]),
    "clientes": (["estado", "pais"], []),
    "produtos": (["categoria"], ["preco_atual"]),
    "preco_competidores": (["nome_concorrente"], ["preco_concorrente"]),
}


def contract_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count failures for each of the 64 contract rules, building unpublished models first."""
    return evaluate_rules(_ensure_all_published(spark, source))


def contract_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values that violate any of the 64 contract rules, with their row counts."""
    return find_violations(_ensure_all_published(spark, source))


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw competitor price rows that contain nulls, once per null column."""
    prices_df = open_tables(spark, source)["bronze_preco_competidores"]
    return checks.null_rows(prices_df, prices_df.columns)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate IDs in raw sales, customers and products."""
    tables = open_tables(spark, source)
    return union_all(
        checks.duplicate_values(tables[name], key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("id_value"), "n_records"
        )
        for name, key in _RAW_ID_COLUMNS.items()
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the silver sales channels outside the accepted list, with their sales counts."""
    sales_df = open_tables(spark, source)["silver_vendas"]
    return checks.unaccepted_values(sales_df, "canal_venda", CHANNELS)


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales with no matching customer record."""
    tables = open_tables(spark, source)
    sales_df = tables["silver_vendas"].select("id_venda", "id_cliente")
    return checks.orphan_rows(
        sales_df, "id_cliente", tables["silver_clientes"], "id_cliente"
    )


def check_text_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count each malformed value in the text sales source that would fail a build."""
    malformed_df = malformed_values(
        read_source(spark, folder, "vendas_texto"), COLUMNS["vendas"]
    )
    return malformed_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_records")
    )


def quarantine_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``quarantine.vendas_rejected`` with invalid raw sales and the column that failed."""
    rejected_df = audits.rejected_rows(
        open_tables(spark, source)["bronze_vendas"], "vendas"
    )
    with get_or_create_warehouse(spark, warehouse) as target:
        return target.replace_table(QUARANTINE, "vendas_rejected", rejected_df)


def cleaning_row_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows rejected, superseded, kept and inferred from bronze to silver, per source."""
    tables = open_tables(spark, source)
    return union_all(
        audits.reconcile_row_counts(
            tables[f"bronze_{name}"], tables[f"silver_{name}"], name
        )
        for name in SOURCES
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the sales fact table and the marts neither drop nor duplicate sales."""
    tables = open_tables(spark, source)
    sales_df = tables.reusable("silver_vendas", *dimensional.SALES_FACT_INPUTS)
    return audits.reconcile_revenue(tables.including({"silver_vendas": sales_df}))


def inferred_product_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sales and price observations for products missing from the catalogue."""
    tables = open_tables(spark, source)
    referencing_dfs = [tables["bronze_vendas"], tables["bronze_preco_competidores"]]
    return audits.catalogue_backlog(
        silver.missing_products(tables["bronze_produtos"], referencing_dfs),
        tables["silver_vendas"],
        tables["silver_preco_competidores"],
    )


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changes made by text normalization, to help fix upstream entry forms."""
    tables = open_tables(spark, source)
    return union_all(
        monitoring.find_normalization_changes(tables[f"bronze_{name}"], normalizers)
        for name, normalizers in silver.TEXT_NORMALIZERS.items()
    )


def tied_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records whose conflicting latest versions were resolved by a tiebreaker."""
    tables = open_tables(spark, source)

    def find_source_ties(name: str) -> DataFrame:
        records_df = _RECORD_BUILDERS[name](tables[f"bronze_{name}"])
        ties_df = monitoring.ties(
            records_df, silver.natural_key(name), TIME_COLUMNS[name]
        )
        return ties_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(map(find_source_ties, SOURCES))


def sale_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the corrected sales with their changed columns and revenue difference."""
    return monitoring.find_corrections(
        silver.sale_records(open_tables(spark, source)["bronze_vendas"])
    )


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report each source's time range and number of days without data."""
    tables = open_tables(spark, source)
    return monitoring.measure_freshness(
        {
            name: coerce(tables[name], {column: to_wall_clock})
            for name, column in TIME_COLUMNS.items()
        }
    )


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure categorical and numeric drift between the initial and incremental deliveries."""
    initial, incremental = (
        read_sources(spark, folder, suffix=suffix) for suffix in ("", DELTA_SUFFIX)
    )

    def measure_source_drift(name: str) -> DataFrame:
        categorical_columns, numeric_columns = _DRIFT_COLUMNS[name]
        bin_exprs = {
            col: silver.TEXT_NORMALIZERS[name][col](col) for col in categorical_columns
        }
        bin_exprs |= {
            col: money.magnitude(F.col(col)).cast("string") for col in numeric_columns
        }
        dfs = (
            silver.cast_columns(delivery[name], name)
            for delivery in (initial, incremental)
        )
        return monitoring.measure_drift(*dfs, bin_exprs).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, SOURCES, measure_source_drift).values())


def delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the incremental delivery would add, remove or update, by mart and column."""
    store = Store.scratch(spark, *MARTS)
    store.apply(read_sources(spark, folder))
    before = Tables.of(spark, {name: store[name].read() for name in MARTS})
    store.apply(read_sources(spark, folder, suffix=DELTA_SUFFIX))
    return compare_models(before, store.tables(), MARTS)


def _ensure_all_published(spark: SparkSession, source: Source) -> Tables:
    tables = open_tables(spark, source)
    unpublished_models = [name for name in STORED_MODELS if not tables.is_stored(name)]
    with Warehouse.scratch(spark) as warehouse:
        return publish(tables, warehouse, unpublished_models)
