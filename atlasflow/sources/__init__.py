"""Scans of the raw inputs and sinks for the outputs."""
