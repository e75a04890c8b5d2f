"""Machine learning models trained on the star schema and evaluated on a holdout period."""
