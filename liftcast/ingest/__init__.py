"""Ingestion of export pages, workout documents and webhook notifications into the flat session table."""
