"""The banking and price-statistics model built from the general operators."""
