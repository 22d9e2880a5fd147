"""Analyses of food recall notices."""
