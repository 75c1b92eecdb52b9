"""Row-level price predictors that require no training."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.hashing import shuffle_key, uniform

# Maps (sample_id, catalog_content, image_link) to a price. Any Spark UDF of these columns works.
Predictor = Callable[[Column, Column, Column], Column]


def random_predictor(
    seed: int, min_price: float = 5.0, max_price: float = 500.0
) -> Predictor:
    """Build a placeholder predictor of random prices rounded to cents, stable per id and seed."""

    def predict(sample_id: Column, _content: Column, _link: Column) -> Column:
        fraction = uniform(shuffle_key("price", seed, sample_id))
        return F.round(min_price + (max_price - min_price) * fraction, 2)

    return predict


def python_predictor(
    price_fn: Callable[[int, str | None, str | None], float],
) -> Predictor:
    """Wrap a Python function of a product's id, text and link as a batched Arrow UDF predictor."""

    @F.arrow_udf("double")
    def predict(ids: pa.Array, contents: pa.Array, links: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (ids, contents, links))
        return pa.array(map(price_fn, *columns), pa.float64())

    return predict
