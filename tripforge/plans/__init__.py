"""Lazy DataFrame plans that define each layer: data quality rules, silver and gold."""
