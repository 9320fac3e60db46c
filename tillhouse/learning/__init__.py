"""ML models trained on the marts and stored in the `activation` layer, each with its test score."""
