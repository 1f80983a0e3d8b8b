"""Scoring and segmentation models trained on contracts and stored features."""
