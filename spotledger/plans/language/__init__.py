"""Audience language tagging, with quality metrics for rules and manual overrides."""
