"""Input vectors for a split's tree models, with the selected features passed through unchanged."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.operators.learning.linear import Ridge, predict_linear


class TreeInputs(NamedTuple):
    """Feature indices (None for all) and an optional ridge model whose prediction is appended."""

    columns: Sequence[int] | None = None
    summary: Ridge | None = None

    @classmethod
    def from_json(cls, fields: Sequence) -> Self:
        """Deserialize from a JSON list of field values."""
        columns, ridge_fields = fields
        return cls(columns, ridge_fields and Ridge(*ridge_fields))

    def vector(self) -> Column:
        """Assemble the model's input vector from the ``features`` array column."""
        arrays = [F.col("features")]
        if self.columns is not None:
            consecutive_groups = groupby(
                enumerate(self.columns), lambda pair: pair[1] - pair[0]
            )
            runs = [[column for _, column in group] for _, group in consecutive_groups]
            arrays = [F.slice("features", run[0] + 1, len(run)) for run in runs]
        if self.summary:
            arrays.append(predict_linear([self.summary]))
        return array_to_vector(F.concat(*arrays or [F.array(F.lit(0.0))]))
