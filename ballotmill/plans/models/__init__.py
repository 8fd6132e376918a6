"""Modeling jobs: similarity between places, voter transitions and predictions."""
