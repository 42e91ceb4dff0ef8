"""Structured Streaming jobs over the session, identity-check and money-movement logs."""
