"""Pipelines that turn a bank's phone campaign CSV deliveries into validated tables and reports."""
