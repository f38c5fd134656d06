"""Relational building blocks: exact ordered splits, grouped least squares,
residual diagnostics, rolling fits, and moments that several models share."""
