"""Model evaluation metrics."""

import pandas as pd


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg
