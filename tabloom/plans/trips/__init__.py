"""Jobs that predict whether a trip falls in the low, middle or high spending class."""
