"""Readers at the edge: landed tables, trip archives and CSV lines, weather responses, station and
status feeds, and keyed status messages."""
