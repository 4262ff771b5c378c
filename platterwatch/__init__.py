"""Disk fleet failure analytics on Spark."""
