"""Atomic writers for tables, objects and zip archives. Readers never see partial writes."""
