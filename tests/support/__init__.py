"""Shared test data, reference models and assertion helpers."""
