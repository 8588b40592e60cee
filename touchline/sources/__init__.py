"""Readers for the stored tables, and decoders from stored API responses to typed rows."""
