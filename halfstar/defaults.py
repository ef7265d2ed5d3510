"""Default parameters for the rating analysis."""

# Valid rating values.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Random seed for all splits and samples, and the fraction of rows that a split holds out.
SEED = 1
HOLDOUT_FRACTION = 0.1

# Regularization strengths for grid search (0 to 10 in steps of 0.25), and the default when not tuning.
LAMBDA_GRID = tuple(step / 4 for step in range(41))
LAMBDA = 4.75

# A model is accepted when its root mean squared error is below this threshold.
TARGET_RMSE = 0.8649
