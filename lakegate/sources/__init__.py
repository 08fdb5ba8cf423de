"""Readers: intake tables, notifications, records, listings and schemas."""
