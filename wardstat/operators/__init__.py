"""Relational building blocks shared by the analytic plans."""
