"""Reusable DataFrame operators: nesting, spatial joins, comparison, profiles."""
