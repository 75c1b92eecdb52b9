"""DuckDB SQL fragments shared by the reference queries of several job modules."""

CATALOGS = """
SELECT 'train' AS dataset, sample_id, catalog_content, image_link, price FROM train_products
UNION ALL
SELECT 'test', sample_id, catalog_content, image_link, NULL FROM test_products
"""

IS_PRICED = "coalesce(isfinite(price) AND price > 0, false)"

ID_HASH = "('0x' || md5(sample_id::VARCHAR)[:8])::BIGINT"


def smape_expr(predicted_label: str) -> str:
    """Build the SQL aggregate for the SMAPE of a log1p-scale prediction against the price column."""
    return f"avg(200 * abs(exp({predicted_label}) - 1 - price) / (abs(exp({predicted_label}) - 1) + price))"
