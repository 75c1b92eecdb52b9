"""Parse raw catalog text into fields and numeric features, using only narrow transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import catalog
from pricewright.functions.prices import is_valid_price

NUMERIC_FEATURES = (
    "value",
    "text_length",
    "word_count",
    "num_bullets",
    "has_value",
    "avg_word_length",
    "has_numbers",
    "value_x_has_value",
    "text_density",
)


def with_parsed_fields(products_df: DataFrame) -> DataFrame:
    """Add item_name, bullet_points, num_bullets, full_text, unit, value and brand.

    All are null when catalog_content is null. Spark prunes any that are not used downstream.
    """
    content = F.col("catalog_content")
    extracted_df = products_df.withColumns(
        {
            "item_name": catalog.item_name(content),
            "unit": catalog.unit(content),
            "_bullets": catalog.extract_bullets(content),
            "_value": catalog.extract_value_text(content),
        }
    )
    bullet_points = F.array_join("_bullets", " ")
    return extracted_df.withColumns(
        {
            "bullet_points": bullet_points,
            "num_bullets": F.array_size("_bullets"),
            "full_text": F.lower(F.concat("item_name", F.lit(" "), bullet_points)),
            "value": catalog.parse_quantity(F.col("_value")),
            "brand": catalog.brand(F.col("item_name")),
        }
    ).drop("_bullets", "_value")


def with_numeric_features(parsed_df: DataFrame) -> DataFrame:
    """Add the ``NUMERIC_FEATURES`` columns to parsed products, filling nulls with zero."""
    text = F.col("full_text")
    base_features_df = parsed_df.withColumns(
        {
            "_words": catalog.words(text),
            "text_length": F.length(text),
            "has_value": F.col("value").isNotNull().cast("int"),
            "has_numbers": catalog.has_digit(text).cast("int"),
        }
    )
    word_count = F.array_size("_words")
    features_df = base_features_df.withColumns(
        {
            "word_count": word_count,
            "avg_word_length": F.try_divide(
                F.length(F.array_join("_words", "")), word_count
            ),
            "value_x_has_value": F.col("value") * F.col("has_value"),
            "text_density": word_count / (F.col("text_length") + 1),
        }
    )
    zero_filled_cols = {name: F.coalesce(name, F.lit(0)) for name in NUMERIC_FEATURES}
    return features_df.withColumns(zero_filled_cols).drop("_words")


def get_labelled_products(products_df: DataFrame) -> DataFrame:
    """Return the products with a finite, positive price, adding label = ln(1 + price)."""
    return products_df.filter(is_valid_price(F.col("price"))).withColumn(
        "label", F.log1p("price")
    )
