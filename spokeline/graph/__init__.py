"""Iterative graph algorithms over edge DataFrames, used for the station network."""
