"""Streaming forms of the operators, their sinks, and helpers to run them."""
