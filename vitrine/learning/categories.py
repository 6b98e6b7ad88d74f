"""Product category classification from names and brands.

Each word votes for the categories it appears in, weighted by the square of its share in each. One
discriminative word, such as the product type, therefore outweighs several common ones, such as
colours. The model is a DataFrame of these votes and is never collected to the driver.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import NOT_INFORMED
from vitrine.operators.joins import lookup_join, measured_lookup_join
from vitrine.scratch import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Pseudo-count added to each word's total, so that a single occurrence carries little weight.
_VOTE_SMOOTHING = 1

# Scale votes to integers so that floating-point summation order cannot affect ties.
_VOTE_SCALE = 10**12


def predict_categories(catalogue: DataFrame, test_from: date) -> DataFrame:
    """Predict each product's category, training on labelled records created before ``test_from``.

    Later records are held out as the ``test`` split to measure accuracy. Products with only
    out-of-vocabulary words fall back to the most frequent category.
    """
    split = (
        F.when(F.col("categoria") == NOT_INFORMED, UNLABELLED)
        .when(F.col("data_criacao").cast("date") >= test_from, TEST)
        .otherwise(TRAIN)
    )
    products = checkpoint(
        catalogue.select(
            "id_produto", "categoria", split.alias("data_split"), _tokenize_product()
        )
    )
    train_df = products.where(F.col("data_split") == TRAIN)
    (majority_category,) = (
        train_df.groupBy("categoria").count().agg(_argmax_category("count")).first()
    )
    words = products.select("id_produto", F.explode("words").alias("word"))
    predictions = (
        measured_lookup_join(words, _compute_word_votes(train_df), "word", "inner")
        .groupBy("id_produto", "categoria")
        .agg(F.sum("points").alias("score"))
        .groupBy("id_produto")
        .agg(_argmax_category("score").alias("likeliest"))
    )
    predicted = F.coalesce("likeliest", F.lit(majority_category)).alias(
        "predicted_category"
    )
    return products.join(predictions, "id_produto", "left").select(
        "id_produto", "categoria", "data_split", predicted
    )


def _tokenize_product() -> Column:
    """Split the full product name and brand into distinct uppercase words."""
    text = F.upper(F.concat_ws(" ", "nome_produto", "marca"))
    return F.array_except(F.split(text, r"\s+"), F.lit(["", NOT_INFORMED])).alias(
        "words"
    )


def _compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute the vote weight (``points``, at least 1) of each observed word-category pair."""
    occurrences = train_df.select("categoria", F.explode("words").alias("word"))
    totals = occurrences.groupBy("word").agg(F.count("*").alias("total"))
    share = F.col("count") / (F.col("total") + _VOTE_SMOOTHING)
    counts = lookup_join(
        occurrences.groupBy("word", "categoria").count(), totals, "word"
    )
    return counts.select(
        "word", "categoria", F.ceil(share * share * _VOTE_SCALE).alias("points")
    )


def _argmax_category(score_col: str) -> Column:
    """Aggregate to the category with the highest ``score_col``, breaking ties by name."""
    return F.min_by("categoria", F.struct(-F.col(score_col), "categoria"))
