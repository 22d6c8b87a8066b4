"""Fitted models that complement neighbourhood-based prediction."""
