"""Readers of landed tables and topic scans."""
