"""Tests that a large initial load is bucketed with a single shuffle."""

from tests.support import collect_rows, collect_shuffle_sizes
from vitrine.incremental.merge import MERGED_TABLES
from vitrine.models.catalog import Tables


def test_bucketing_cleaned_sales_needs_no_extra_shuffle(spark, hostile):
    tables = Tables.from_folder(spark, hostile)
    sales_df = MERGED_TABLES["silver_vendas"].clean(tables)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(collect_shuffle_sizes(sales_df.repartition(num_buckets, "id_venda"))) == 1
    )
    assert collect_rows(sales_df) == collect_rows(tables["silver_vendas"])
