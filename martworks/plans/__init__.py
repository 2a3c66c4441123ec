"""Composed plans: the lazy lake model, named queries and the layer jobs."""
