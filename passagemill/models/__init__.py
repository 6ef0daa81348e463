"""Pluggable encoders, answer models and judges, with offline stubs."""
