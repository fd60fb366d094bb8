"""Analytic plans: views, dashboard exports, relabelled variants, loads."""
