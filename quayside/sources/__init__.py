"""Readers that load tables, CSV lines, storage events and folder listings as typed rows."""
