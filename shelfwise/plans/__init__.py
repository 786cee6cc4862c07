"""Queries and jobs over a folder of feeds, composed from the operators."""
