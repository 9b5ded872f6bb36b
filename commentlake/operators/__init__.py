"""Transformations from DataFrames to DataFrames. They know nothing of where input lies or output goes.

Most only build a plan. Those that choose a strategy by size, or that iterate, run small jobs when they are called.
"""
