"""Warehouse loads, control jobs and business reports."""
