"""Model training and prediction on the feature matrices.

Inputs are prepared for all models at once, using joins and aggregations keyed by model. Each model is then
fitted by MLlib on its own rows, so the same code path scales to both large models and large numbers of models.
"""
