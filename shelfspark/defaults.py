"""Defaults that must be consistent across jobs. Each can be overridden per call."""

# Reference year for computing book ages.
AS_OF_YEAR = 2026

# Random seed for all sampling, splitting and training.
SEED = 42

# Fraction of labeled books held out for testing, and number of cross-validation folds for the rest.
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Probability threshold for predicting that a book will be listed.
THRESHOLD = 0.5
