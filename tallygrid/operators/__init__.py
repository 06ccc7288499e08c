"""Reusable DataFrame transformations for keyed time series.

Operators take key, date and measure column names as arguments and are independent of any particular feed. Chain
them with `DataFrame.transform`.
"""
