"""Evaluation of the assistant against the labelled benchmark."""
