"""Declarative experiment configuration: feature sets, hyperparameter grids and studies."""
