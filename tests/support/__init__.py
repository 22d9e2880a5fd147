"""Test helpers: comparison utilities, synthetic inputs, and simple reference parsers."""
