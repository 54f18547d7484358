"""Monitoring metrics and models built from run reports across loads."""
