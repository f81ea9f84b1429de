"""Readers and writers: spreadsheet exports, layered lake snapshots, warehouse tables."""
