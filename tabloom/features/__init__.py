"""Preprocessing stages that are fitted on training data and can then transform any dataset."""
