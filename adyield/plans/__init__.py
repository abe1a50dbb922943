"""Whole plans: the marketing table context, named queries and batch jobs."""
