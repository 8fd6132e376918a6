"""Descriptive analytics jobs: rankings, trends, turnout, seats and estimates."""
