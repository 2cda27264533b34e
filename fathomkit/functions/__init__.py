"""Reusable column expressions and skew-safe sequencing helpers."""
