"""Training and evaluating binary classifiers on any DataFrame."""
