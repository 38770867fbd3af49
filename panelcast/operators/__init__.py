"""Lazy DataFrame operators: cleaning, features, models, evaluation, quality and reports."""
