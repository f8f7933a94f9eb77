"""Readers and writers for landed files, remote objects, tables and the serving database."""
