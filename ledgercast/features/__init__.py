"""Quarterly client and product features, and the two feature matrices used to train the models."""
