"""Typed table readers, the table bundle and safe writers."""
