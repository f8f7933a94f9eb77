"""Data catalog: inventory, change tracking and data discovery."""
