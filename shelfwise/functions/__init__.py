"""Reusable column expressions and helpers."""
