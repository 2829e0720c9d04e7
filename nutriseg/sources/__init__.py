"""Readers and writers: stored tables, export lines, DDL and JDBC."""
