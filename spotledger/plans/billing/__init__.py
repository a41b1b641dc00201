"""Billing terms and spot pricing reports."""
