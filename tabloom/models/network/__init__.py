"""Feed-forward classifiers using data-parallel training with weight averaging after each epoch."""
