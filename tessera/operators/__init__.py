"""Operators over any DataFrame: profiles, distributions, statistics,
feature transforms, dimension reduction, models and evaluation."""
