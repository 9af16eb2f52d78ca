"""Reusable DataFrame → DataFrame steps that Spark has no single call for."""
