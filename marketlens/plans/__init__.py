"""Logical plans: the master table and every analysis built on it."""
