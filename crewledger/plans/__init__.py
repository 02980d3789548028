"""The three reporting tables and the business rules shared by all jobs. This package does not publish output.

On large tables, building a plan may eagerly run small jobs to sample for hot keys or to materialize
DataFrames that several steps reuse.
"""
