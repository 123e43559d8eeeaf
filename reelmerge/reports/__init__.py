"""Analytical reports on film data and provider updates."""
