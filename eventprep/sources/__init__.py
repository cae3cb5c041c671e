"""Inputs and outputs: files, message topics, JDBC tables and snapshot tables."""
