"""Whole jobs: cleaning presets, feature tables, the scoring unit, tree models and answer files."""
