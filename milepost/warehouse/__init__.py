"""Warehouse tables for a deployment: layouts, migrations and maintenance."""
