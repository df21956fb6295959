"""Whole refresh runs and the named jobs built from them."""
