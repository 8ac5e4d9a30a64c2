"""Readers and writers for input tables, versioned outputs, CSV, JSON and the paginated workout service."""
