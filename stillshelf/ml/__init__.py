"""Spark ML stages: feature transformers, the four stage-1 learners and the stacking ensemble."""
