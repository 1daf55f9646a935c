"""Reusable DataFrame operators. None of them requires an entire group to fit in a single task."""
