"""Inputs: landed raw tables, JSON landing directories and REST API responses."""
