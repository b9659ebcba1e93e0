"""Load, validate, store and document the eight business tables."""
