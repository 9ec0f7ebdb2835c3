"""Spark column expressions shared by the jobs."""
