"""Operators that clean, measure and encode text corpora for model training."""
