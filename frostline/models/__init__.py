"""Scoring, training and persistence for the small decision trees that run on the trucks."""
