"""Market basket analysis. A basket holds the items of one valid order."""
