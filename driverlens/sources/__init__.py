"""Readers of landed tables and decoders of stored payloads (XML, JSON, HTML)."""
