"""Cleaning, revising and analysing monthly retail turnover."""
