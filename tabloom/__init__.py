"""Profile, clean, encode, train, score and evaluate tabular classifiers on Spark."""

__version__ = "0.1.0"
