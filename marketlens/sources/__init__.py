"""Readers and writers: raw inputs, CSV round trips, catalog tables and JDBC."""
