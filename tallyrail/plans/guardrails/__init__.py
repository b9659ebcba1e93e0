"""Guardrails for model-generated SQL: screening, row limits and sandboxed execution."""
