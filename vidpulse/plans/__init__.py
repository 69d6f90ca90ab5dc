"""Compositions of the operators: staging, loads, ranking, the daily run."""
