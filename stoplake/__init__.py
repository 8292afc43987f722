"""Cleaning, loading and reporting of traffic stop records on Apache Spark."""
