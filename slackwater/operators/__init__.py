"""Reusable DataFrame operators for windows, sessions, watermarks and triggers."""
