"""Analytical queries on the data models: dashboard metrics, trends, billing audits and traffic."""
