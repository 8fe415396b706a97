"""Classifier that predicts a hospital's risk tier from its features."""
