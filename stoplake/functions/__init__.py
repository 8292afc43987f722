"""Scalar and aggregate column expressions. All except accent folding use only built-in Spark functions."""
