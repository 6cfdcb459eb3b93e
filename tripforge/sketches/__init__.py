"""Approximate queries using mergeable sketches, for metrics too costly to compute exactly daily."""
