"""The analyses: race results, race catalogue, survey and models."""
