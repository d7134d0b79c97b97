"""Distributed building blocks shared by the reports."""
