"""Cleaning and analysis of quarterly price indexes, including comparisons with turnover."""
