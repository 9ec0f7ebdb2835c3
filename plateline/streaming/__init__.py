"""Checkpointed streaming stages: files to bronze, bronze to silver, silver to gold."""
