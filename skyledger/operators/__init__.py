"""Checks, reports and analyses implemented as DataFrame transformations."""
