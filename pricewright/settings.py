"""Tunable settings, with defaults suited to a catalog of groceries and household goods."""

from dataclasses import dataclass

SEED = 42
NUM_FOLDS = 5
LEARNERS = ("a", "b")
DEBUG_SAMPLE_SIZE = 1_000
PSEUDO_LABEL_FRACTION = 0.2
SMOOTHING = 10.0

# Blend weights for learner a: one for per-fold diagnostics, and a default for reports that do not
# tune their own.
DIAGNOSTIC_BLEND_WEIGHT = 0.7
DEFAULT_BLEND_WEIGHT = 0.05


@dataclass(frozen=True)
class TextSettings:
    """TF-IDF vocabulary limits and the number of SVD components for the text features."""

    max_terms: int = 30_000
    max_words: int = 3
    min_products: int = 2
    components: int = 300


DEFAULT_TEXT_SETTINGS = TextSettings()


@dataclass(frozen=True)
class LearnerSettings:
    """Gradient boosting settings. Training stops after ``patience`` rounds without improvement.

    Boosting starts from the mean label and scales each tree by the learning rate.
    ``full_first_step`` skips shrinkage for the first tree, which speeds up convergence with a few
    shallow trees but overfits with deep ones.

    Trees whose learning rates sum to at most ``batch_step`` would see nearly identical residuals,
    so they are fitted as a batch that shares residuals and passes over the data. Set it to 0 to fit
    trees sequentially. The validation error is logged every ``log_every`` rounds.
    """

    max_rounds: int
    learning_rate: float
    min_leaf_rows: int
    max_depth: int = 8
    row_share: float = 0.85
    feature_share: float = 0.85
    patience: int = 150
    bins: int = 32
    full_first_step: bool = False
    batch_step: float = 0.15
    log_every: int = 500

    @property
    def trees_per_batch(self) -> int:
        """The number of trees fitted on the same residuals."""
        return max(1, int(round(self.batch_step / self.learning_rate, 6)))


@dataclass(frozen=True)
class Settings:
    """Settings for the training jobs. The defaults are for a full run, which is slow.

    ``out_of_fold_encodings`` excludes a train product's own price from its brand and unit target
    encodings, preventing target leakage that would make cross-validation scores optimistic.

    The trees always receive every feature. ``linear_summary`` adds a ridge regression prediction as
    an extra feature, which captures in one pass much of what hundreds of boosting rounds would.
    """

    seed: int = SEED
    folds: int = NUM_FOLDS
    debug: bool = False
    use_images: bool = True
    use_pseudo_labels: bool = True
    pseudo_share: float = PSEUDO_LABEL_FRACTION
    approximate_quantiles: bool = False
    smoothing: float = SMOOTHING
    out_of_fold_encodings: bool = False
    text: TextSettings = DEFAULT_TEXT_SETTINGS
    learner_a: LearnerSettings = LearnerSettings(
        max_rounds=3_000, learning_rate=0.015, min_leaf_rows=25
    )
    learner_b: LearnerSettings = LearnerSettings(
        max_rounds=2_500, learning_rate=0.02, min_leaf_rows=3
    )
    linear_summary: bool = False

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")
        if not 0 <= self.pseudo_share <= 1:
            raise ValueError("pseudo_share must lie between 0 and 1")

    @property
    def learners(self) -> dict[str, LearnerSettings]:
        """The settings of both learners, keyed by learner name."""
        return dict(zip(LEARNERS, (self.learner_a, self.learner_b)))


FULL_SETTINGS = Settings()

# Each tree level scans the data, so quick runs use a few shallow trees and high learning rates.
QUICK_SETTINGS = Settings(
    learner_a=LearnerSettings(
        max_rounds=16,
        learning_rate=0.4,
        min_leaf_rows=25,
        max_depth=3,
        full_first_step=True,
    ),
    learner_b=LearnerSettings(
        max_rounds=16,
        learning_rate=0.5,
        min_leaf_rows=3,
        max_depth=3,
        full_first_step=True,
    ),
)
