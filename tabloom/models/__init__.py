"""Classifiers trained by aggregating compact per-partition statistics."""
