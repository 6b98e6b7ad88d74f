"""Test column expressions on boundary values."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import casts, dates, keys, labels, money, text

MALFORMED = "malformed"
MISSING = text.NOT_INFORMED


def evaluate(spark, expression, source_type, values):
    """Evaluate the expression on each value and return the results in input order."""
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{source_type}>"))
    )
    return [result for (result,) in df.select(expression(F.col("col"))).collect()]


def assert_maps(spark, expression, source_type, expected):
    results = evaluate(spark, expression, source_type, expected)
    assert dict(zip(expected, results, strict=True)) == expected


@pytest.mark.parametrize(
    ("spelling", "expected"),
    [
        (
            text.clean_text,
            {" Ana  Maria ": "Ana  Maria", "\tAna": "\tAna", " ": MISSING},
        ),
        (text.clean_upper, {" sp ": "SP", "são": "SÃO", "": MISSING, None: MISSING}),
        (
            text.clean_slug,
            {
                " Loja Fisica ": "loja_fisica",
                "Loja  Física": "loja__física",
                "NAO_INFORMADO": "nao_informado",
                None: MISSING,
            },
        ),
        (
            text.clean_title,
            {
                "guiné-bissau": "Guiné-Bissau",
                "GAMA.NET": "Gama.Net",
                "ǆab": "Ǆab",
                "a ⓐb": "A ⓐB",
                "côte d'ivoire": "Côte D'Ivoire",
                "NAO_INFORMADO": "Nao_Informado",
                "loja 24HORAS": "Loja 24horas",
                "a -  b\tc.": "A -  B\tC.",
                "são": "SãO",
                "Já Certo & Cia": "Já Certo & Cia",
                "Muito Longo " * 5000 + "fim": "Muito Longo " * 5000 + "Fim",
                "  ": MISSING,
            },
        ),
    ],
)
def test_text_normalization(spark, spelling, expected):
    assert_maps(spark, spelling, "string", expected)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("cast", "source_type", "expected"),
    [
        (
            casts.to_key,
            "string",
            {" 007 ": "007", "  ": None, "\t7": "\t7", None: None},
        ),
        (casts.to_key, "bigint", {-7: "-7", 2**62: str(2**62)}),
        (
            casts.to_key,
            "double",
            {
                1.0: "1",
                12345678901.0: "12345678901",
                math.nan: None,
                1.5: MALFORMED,
                1e15: MALFORMED,
                math.inf: MALFORMED,
            },
        ),
        (
            casts.to_integer,
            "double",
            {2.7: 3, 2.5: 2, 3.5: 4, 0.5: 0, math.nan: None, 2147483647.5: MALFORMED},
        ),
        (
            casts.to_integer,
            "decimal(12,1)",
            {"2.5": 3, "-2.5": -3, "3000000000": MALFORMED},
        ),
        (
            casts.to_integer,
            "string",
            {" +02 ": 2, "2.7": MALFORMED, "": MALFORMED, "1\n": MALFORMED, None: None},
        ),
        (
            casts.to_money,
            "string",
            {
                "99.995": Decimal("100.00"),
                "-0.005": Decimal("-0.01"),
                "0.004": Decimal(0),
                "0" * 50 + "1." + "9" * 50: Decimal(2),
                "1e2": MALFORMED,
                "99999999.995": MALFORMED,
            },
        ),
        (
            casts.to_money,
            "double",
            {1.005: Decimal("1.01"), 1e8: MALFORMED, -math.inf: MALFORMED},
        ),
        (casts.to_money, "float", {1.005: Decimal("1.01"), math.nan: None}),
        (casts.to_money, "int", {5: Decimal(5), 10**8: MALFORMED}),
        (
            casts.to_wall_clock,
            "string",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2023-10-01T00:30:00.5": datetime(2023, 10, 1, 0, 30, 0, 500000),
                "2023-02-29": MALFORMED,
                "2024-01-01 10:00": MALFORMED,
                "2024-01-01 10:00:00Z": MALFORMED,
            },
        ),
    ],
)
def test_casts_do_not_depend_on_ansi_mode(
    spark, configure, ansi, cast, source_type, expected
):
    configure({"spark.sql.ansi.enabled": ansi})
    data_type = spark.range(1).select(F.lit(None).cast(source_type)).schema[0].dataType

    def apply_cast(raw_col):
        typed = cast(raw_col, data_type)
        return F.struct(
            typed.value, F.lit(False) if typed.malformed is None else typed.malformed
        )

    results = evaluate(spark, apply_cast, source_type, expected)
    assert all(malformed is not None for _, malformed in results)
    assert [MALFORMED if malformed else value for value, malformed in results] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            labels.sale_band,
            {"99.99": "barato", "100": "medio", "500": "medio", "500.01": "caro"},
        ),
        (
            labels.product_band,
            {
                None: MISSING,
                "-1": "BASICO",
                "500": "BASICO",
                "500.01": "MEDIO",
                "1000": "MEDIO",
                "1000.01": "PREMIUM",
            },
        ),
        (
            labels.customer_segment,
            {
                "4999.99": "REGULAR",
                "5000": "TOP_TIER",
                "9999.99": "TOP_TIER",
                "10000": "VIP",
            },
        ),
        (
            money.magnitude,
            {"-3": 0, "0.99": 0, "1": 1, "511.99": 256, "512": 512, None: None},
        ),
    ],
)
def test_amount_bucket_boundaries(spark, label, expected):
    assert_maps(spark, label, "decimal(10,2)", expected)


def make_price_position_expr(**market_stats):
    stat_cols = {name: F.lit(Decimal(value)) for name, value in market_stats.items()}
    return lambda own_price: labels.price_position(own_price, **stat_cols)


def test_price_position_uses_strict_comparisons(spark):
    expected = {
        "89": "MAIS_BARATO_QUE_TODOS",
        "90": "ABAIXO_DA_MEDIA",
        "100": "NA_MEDIA",
        "110": "ACIMA_DA_MEDIA",
        "111": "MAIS_CARO_QUE_TODOS",
        None: "SEM_DADOS",
    }
    position = make_price_position_expr(lowest=90, highest=110, total=200, count=2)
    assert_maps(spark, position, "decimal(10,2)", expected)


def test_price_position_compares_against_unrounded_mean(spark):
    position = make_price_position_expr(
        lowest=10, highest="10.01", total="300000.01", count=30000
    )
    assert_maps(spark, position, "decimal(10,2)", {"10": "ABAIXO_DA_MEDIA"})


def test_percent_above_is_null_when_base_is_zero_or_null(spark):
    expected = {100: 50.0, 0: None, None: None}
    assert_maps(
        spark, lambda base: money.percent_above(F.lit(150), base), "int", expected
    )


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (dates.weekday_number, {"2024-01-07": 0, "2024-01-13": 6}),
        (dates.weekday_name, {"2024-01-07": "Domingo", "2024-01-09": "Terca"}),
        (
            dates.is_weekend,
            {"2024-01-07": True, "2024-01-08": False, "2024-01-13": True},
        ),
        (dates.month_name, {"2024-01-31": "January", "2024-12-01": "December"}),
        (dates.month_start, {"2023-10-31": date(2023, 10, 1)}),
        (dates.month_label, {"2023-10-01": "2023-10"}),
    ],
)
def test_date_parts(spark, part, expected):
    assert_maps(spark, part, "date", expected)


def test_composite_key_is_null_when_any_part_is_null(spark):
    expected = {
        "2024-01-07": hashlib.md5("é|2024-01-07".encode()).hexdigest(),
        None: None,
    }
    assert_maps(
        spark, lambda day: keys.composite_key(F.lit("é"), day), "date", expected
    )
