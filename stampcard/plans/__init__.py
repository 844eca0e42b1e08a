"""Reports on campaigns, rewards, sessions and vouchers.

Each topic module turns DataFrames into a report. ``jobs`` runs them on a warehouse folder.
"""
