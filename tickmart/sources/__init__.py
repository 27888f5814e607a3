"""Readers and writers for input tables, the landing zone, the data lake and scratch storage."""
