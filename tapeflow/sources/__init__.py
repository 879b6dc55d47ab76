"""Readers for the lake, the raw capture logs and folder listings."""
