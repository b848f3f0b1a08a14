"""Readers for the stored tables and the landing batch, and the CSV writers."""
