"""Training settings for the tests."""

from dataclasses import replace

from pricewright.settings import QUICK_SETTINGS, LearnerSettings

# With the linear model's prediction as a feature, the learners need very few trees to fit well.
LINEAR_SUMMARY_PROFILE = replace(
    QUICK_SETTINGS,
    linear_summary=True,
    learner_a=replace(
        QUICK_SETTINGS.learner_a, max_rounds=6, learning_rate=0.3, max_depth=4
    ),
    learner_b=replace(QUICK_SETTINGS.learner_b, max_rounds=8, learning_rate=0.4),
)

# Minimal learners for tests that cover the surrounding pipeline rather than model quality.
_TWO_STUMP_LEARNER = LearnerSettings(
    max_rounds=2, learning_rate=0.5, min_leaf_rows=1, max_depth=1
)
STUMP_PROFILE = replace(
    QUICK_SETTINGS,
    folds=2,
    learner_a=_TWO_STUMP_LEARNER,
    learner_b=replace(_TWO_STUMP_LEARNER, full_first_step=True),
)
