"""Reusable DataFrame -> DataFrame steps. Each is usable with ``df.transform``."""
