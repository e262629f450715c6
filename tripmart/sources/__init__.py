"""Readers and writers: input tables, deliveries, lookup files, stored tables and scratch space."""
