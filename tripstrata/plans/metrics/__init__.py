"""Reporting and retention jobs for scraped metric samples."""
