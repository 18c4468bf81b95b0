"""Warehouse builders, recommendations, analytics and graph jobs."""
