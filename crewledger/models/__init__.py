"""Predictive modelling and scoring jobs, whose outputs are estimates rather than exact results."""
