"""Training, tuning, persistence and evaluation of the logistic regression renewal model."""
